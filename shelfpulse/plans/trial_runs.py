"""Helpers that run a streaming job to completion over the retained topic, from a fresh checkpoint.

``start_job`` is one of the ``start_*`` functions in :mod:`shelfpulse.streaming`. It is called with the
message stream, ``args``, its deployment and ``kwargs``, in that order.
"""

from collections.abc import Callable

from pyspark.sql.streaming import StreamingQuery

from shelfpulse.sources.tables import Tables
from shelfpulse.storage.scratch import create_scratch_folder
from shelfpulse.streaming.replay import NO_DELAY, Replay
from shelfpulse.streaming.runner import Deployment
from shelfpulse.streaming.supervision import Supervisor

JobStarter = Callable[..., StreamingQuery]


def run_on_backlog(
    tables: Tables, start_job: JobStarter, *args: object, **kwargs: object
) -> str:
    """Run the job with the whole topic as its backlog, so no data is late, and return its output directory."""
    deployment = Deployment.under(
        create_scratch_folder(tables.spark, "stream"), trigger=None
    )
    with Supervisor(tables.spark) as supervisor:
        supervisor.add(
            _job_name(start_job),
            start_job(tables.message_stream(), *args, deployment, **kwargs),
        )
        supervisor.await_termination()
    return deployment.output


def build_arrival_replay(tables: Tables) -> Replay:
    """Stage the topic for replay in arrival order, grouped into ten-minute slots."""
    replay_dir = create_scratch_folder(tables.spark, "replay")
    return Replay.in_arrival_order(tables.read_texts("review_messages"), replay_dir)


def run_on_replay(
    tables: Tables,
    replay: Replay,
    start_job: JobStarter,
    *args: object,
    **kwargs: object,
) -> str:
    """Run the job with one replay delivery per micro-batch, record its metrics and return its output directory."""
    scratch_dir = create_scratch_folder(tables.spark, "stream")
    deployment = Deployment.under(scratch_dir, NO_DELAY)
    with Supervisor(tables.spark, f"{scratch_dir}/metrics") as supervisor:
        supervisor.add(
            _job_name(start_job),
            start_job(replay.topic.stream(tables.spark), *args, deployment, **kwargs),
        )
        replay.feed(supervisor)
    return deployment.output


def _job_name(start_job: JobStarter) -> str:
    return start_job.__name__.removeprefix("start_")
