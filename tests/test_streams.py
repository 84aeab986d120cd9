"""Tests for streaming jobs across micro-batches, restarts and replays."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from shelfpulse.functions.times import DAY, EPOCH, HOUR
from shelfpulse.jobs.export_state import open_windows
from shelfpulse.plans.common_sql import REVIEWS, statement
from shelfpulse.plans.sentiment_streams import stream_runtime_metrics
from shelfpulse.plans.topic import (
    drop_retried_messages_stream,
    rate_limited_intake_stream,
)
from shelfpulse.sources.tables import Tables
from shelfpulse.sources.topics import EARLIEST, LATEST
from shelfpulse.storage.parquet import create_local_df
from shelfpulse.streaming import intake, live_tables, sentiment, trends
from shelfpulse.streaming.runner import (
    Deployment,
    start_foreach_batch,
    state_partitions,
)
from shelfpulse.streaming.supervision import Supervisor, read_metrics
from tests.support import (
    LEXICON,
    STOP_WORDS,
    FakeBroker,
    at,
    payload,
    collect_sorted_rows,
    run_sql,
)

SCORER = sentiment.lexicon_scorer(LEXICON)


class JobHarness:
    """Run a streaming job against a dedicated topic, restarting it for each batch."""

    def __init__(self, spark, home: Path, start, *inputs, position=EARLIEST):
        self.spark = spark
        self.start = start
        self.inputs = inputs
        self.position = position
        self.broker = FakeBroker(home / "topic")
        self.deployment = Deployment.under(str(home), trigger=None)
        self.output = self.deployment.output
        self.metrics = f"{home}/metrics"

    def run(self, *messages):
        if messages:
            self.last_file = self.broker.send(*messages)
        stream_df = self.broker.topic.stream(
            self.spark, self.position, self.deployment.checkpoint
        )
        with Supervisor(self.spark, self.metrics) as supervisor:
            supervisor.add(
                "job", query := self.start(stream_df, *self.inputs, self.deployment)
            )
            supervisor.await_termination()
        return query

    def forget_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash right after a batch is written."""
        commits_dir = Path(self.deployment.checkpoint, "commits")
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def start_categories(messages, deployment):
    categories_df = create_local_df(
        messages.sparkSession, [("Dune", "Fiction")], "book string, category string"
    )
    return sentiment.start_category_sentiment(
        messages, SCORER, categories_df, deployment
    )


FIRST_BATCH = [
    (at(1, 30), payload("good good sand")),
    (at(2), payload("awful and slow", "Emma")),
    (at(2), b"{cut"),
    (at(5, 10), payload("great sand")),
]
SECOND_BATCH = [
    (at(1, 30), payload("good good sand")),
    (at(1), payload("slow sand", None)),
    (at(3), payload("bad spice")),
    (at(4), None),
    (at(7), payload("plain spice", "Emma")),
]
JOBS = {
    "parsing": (intake.read_reviews, intake.start_parsing),
    "quarantine": (intake.read_quarantine, intake.start_quarantine),
    "deduplication": (intake.read_reviews, intake.start_deduplication),
    "word trends": (trends.read_word_trends, trends.start_word_trends, STOP_WORDS),
    "cardinalities": (
        trends.read_window_cardinalities,
        trends.start_window_cardinalities,
        STOP_WORDS,
    ),
    "book sentiment": (
        sentiment.read_book_sentiment,
        sentiment.start_book_sentiment,
        SCORER,
    ),
    "categories": (sentiment.read_category_sentiment, start_categories),
    "bursts": (sentiment.read_bursts, sentiment.start_review_activity, SCORER),
    "top words": (live_tables.read_top_words, live_tables.start_top_words, STOP_WORDS),
    "board": (
        live_tables.read_sentiment_board,
        live_tables.start_sentiment_board,
        SCORER,
    ),
    "book records": (
        live_tables.read_book_records,
        live_tables.start_book_records,
        SCORER,
    ),
    "first sightings": (
        live_tables.read_first_sightings,
        live_tables.start_first_sightings,
        STOP_WORDS,
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_restart_and_replay_are_idempotent(spark, tmp_path, name):
    read_output, *job_args = JOBS[name]
    baseline = JobHarness(spark, tmp_path / "a", *job_args)
    restarted = JobHarness(spark, tmp_path / "b", *job_args)
    baseline.run(*FIRST_BATCH, *SECOND_BATCH)
    restarted.run(*FIRST_BATCH)
    restarted.run(*SECOND_BATCH)
    restarted.forget_last_commit()
    restarted.run()
    assert (
        collect_sorted_rows(read_output(spark, restarted.output))
        == collect_sorted_rows(read_output(spark, baseline.output))
        != []
    )


def start_patient_sentiment(messages, deployment):
    return sentiment.start_book_sentiment(messages, SCORER, deployment, watermark=None)


@pytest.mark.parametrize(
    ("job", "counted", "expected"),
    [
        pytest.param(JOBS["deduplication"], "count(*)", 7, id="deduplication"),
        pytest.param(JOBS["bursts"], "sum(reviews)", 9, id="bursts"),
        pytest.param(JOBS["categories"], "sum(reviews)", 3 * 9, id="categories"),
        pytest.param(
            JOBS["cardinalities"], "sum(occurrences)", 2 * 9, id="cardinalities"
        ),
        pytest.param(
            (sentiment.read_book_sentiment, start_patient_sentiment),
            "sum(reviews)",
            3 * 9,
            id="means",
        ),
    ],
)
def test_jobs_without_watermark_lose_no_data_under_clock_skew(
    spark, tmp_path, job, counted, expected
):
    read_output = job[0]
    job = JobHarness(spark, tmp_path, *job[1:])
    year = 365 * DAY
    for event_times in (
        [at(0), EPOCH],
        [at(0) + year],
        [at(1), at(0)],
        [at(0) - year, EPOCH, EPOCH - DAY, at(2)],
    ):
        job.run(*((sent_at, payload("good")) for sent_at in event_times))
    assert read_output(spark, job.output).selectExpr(counted).first()[0] == expected


def test_batch_writes_only_updated_rows_and_replay_overwrites_them(spark, tmp_path):
    job = JobHarness(spark, tmp_path, trends.start_word_trends, STOP_WORDS)
    job.run((at(0, 30), payload("aa bb")))
    job.run((at(1), payload("aa")))
    job.forget_last_commit()
    job.run()
    assert collect_sorted_rows(
        trends.read_word_revisions(spark, job.output),
        "batch_id",
        "word",
        "window_start",
        "word_count",
    ) == [
        *((0, word, at(minute), 1) for word in ("aa", "bb") for minute in (-1, 0)),
        (1, "aa", at(0), 2),
        (1, "aa", at(1), 1),
    ]


def test_new_checkpoint_supersedes_old_output_without_overwriting_it(spark, tmp_path):
    old_job = JobHarness(spark, tmp_path / "old", trends.start_word_trends, STOP_WORDS)
    old_job.run((at(0), payload("aa bb")))
    old_job.run((at(0), payload("aa aa")))
    new_job = JobHarness(spark, tmp_path / "new", trends.start_word_trends, STOP_WORDS)
    new_job.deployment = Deployment(
        old_job.output, new_job.deployment.checkpoint, trigger=None
    )
    new_job.run((at(0), payload("aa aa")))
    assert set(
        collect_sorted_rows(
            trends.read_word_trends(spark, old_job.output), "word", "word_count"
        )
    ) == {("aa", 2), ("bb", 1)}


def test_drops_windows_ending_at_or_before_watermark(spark, tmp_path):
    job = JobHarness(spark, tmp_path, trends.start_word_trends, STOP_WORDS)
    job.run((at(0, 30), payload("aa")), (at(50), payload("the")))
    job.run((at(9), payload("bb")))
    job.run((at(0, 40), payload("aa")))
    job.run(
        (at(1, 50), payload("aa")),
        (at(4, 30), payload("cc")),
        (at(5, 30), payload("dd")),
    )

    assert collect_sorted_rows(
        trends.read_word_trends(spark, job.output), "word", "window_start", "word_count"
    ) == [
        ("aa", at(-1), 2),
        ("aa", at(0), 2),
        ("bb", at(8), 1),
        ("bb", at(9), 1),
        ("dd", at(5), 1),
    ]
    metrics = collect_sorted_rows(
        read_metrics(spark, job.metrics),
        "batch_id",
        "late_rows_dropped",
        "released_state_rows",
    )
    assert metrics == [(0, 0, 0), (1, 0, 0), (2, 0, 2), (3, 5, 0)]


def test_latest_starting_offset_is_resolved_on_first_start_only(spark, tmp_path):
    job = JobHarness(spark, tmp_path, intake.start_parsing, position=LATEST)
    job.run((at(0), payload("backlog")))
    job.run((at(1), payload("while down")))
    assert collect_sorted_rows(intake.read_reviews(spark, job.output), "review") == [
        ("while down",)
    ]


def test_job_continues_after_source_data_loss(spark, tmp_path):
    job = JobHarness(spark, tmp_path, trends.start_word_trends, STOP_WORDS)
    job.run((at(0), payload("lost")))
    job.forget_last_commit()
    job.last_file.unlink()
    job.run((at(0), payload("kept")))
    assert set(
        collect_sorted_rows(trends.read_word_trends(spark, job.output), "word")
    ) == {("kept",)}


def test_open_windows_survive_restart_and_are_written_once(spark, tmp_path):
    job = JobHarness(spark, tmp_path, trends.start_closed_windows, STOP_WORDS)
    read_output = partial(trends.read_closed_windows, spark, job.output)
    job.run((at(0, 30), payload("aa")), (at(4), payload("bb")))
    assert collect_sorted_rows(read_output()) == [(at(-1), at(1), "aa", 1)]
    job.run((at(1, 30), payload("aa")), (at(5), payload("bb")))
    job.forget_last_commit()
    job.run()
    assert collect_sorted_rows(read_output()) == [
        (at(-1), at(1), "aa", 1),
        (at(0), at(2), "aa", 2),
    ]


def test_job_resumes_after_exporting_open_window_state(spark, tmp_path):
    job = JobHarness(spark, tmp_path, trends.start_word_trends, STOP_WORDS)
    batches = (
        [(at(0, 30), payload("aa")), (at(4), payload("bb"))],
        [(at(0), payload("aa"))],
    )
    for total, messages in enumerate(batches, 1):
        job.run(*messages)
        state_rows = collect_sorted_rows(
            open_windows(spark, job.deployment.checkpoint),
            "name",
            "window_end",
            "total",
        )
        assert state_rows == [("aa", at(2), total), ("bb", at(5), 1), ("bb", at(6), 1)]


def test_late_review_merges_two_burst_sessions(spark, tmp_path):
    job = JobHarness(spark, tmp_path, sentiment.start_review_activity, SCORER)
    job.run(
        (at(0, 1), payload("great")),
        (at(6, 1), payload("good")),
        (at(9, 1.000001), payload("awful")),
    )
    assert sentiment.read_bursts(spark, job.output).count() == 3
    job.run((at(3, 1), payload("plain")))
    assert collect_sorted_rows(sentiment.read_bursts(spark, job.output)) == [
        ("Dune", at(0, 1), at(6, 1), 3, 0.5),
        ("Dune", at(9, 1.000001), at(9, 1.000001), 1, -1.0),
    ]
    assert sentiment.read_bursts(spark, job.output, gap=HOUR).count() == 1


def test_only_new_and_corrected_words_are_upserted(spark, tmp_path):
    job = JobHarness(spark, tmp_path, live_tables.start_first_sightings, STOP_WORDS)
    job.run((at(5), payload("known corrected")))
    job.run((at(6), payload("known new")), (at(1), payload("corrected", None)))
    assert collect_sorted_rows(
        spark.read.parquet(f"{job.output}/version=2"), "word", "first_sent_at", "book"
    ) == [
        ("corrected", at(1), None),
        ("new", at(6), "Dune"),
    ]


def test_quarantine_preserves_raw_payloads_and_counts_by_reason(spark, tmp_path):
    job = JobHarness(spark, tmp_path, intake.start_quarantine)
    # The invalid payloads are synthetic test data.
    invalid_payloads = [None, b"", b"{}", b"\x80\xfe"]
    query = job.run((at(0), payload("")), *((at(0), body) for body in invalid_payloads))
    assert collect_sorted_rows(
        intake.read_quarantine(spark, job.output), "payload"
    ) == [(body,) for body in invalid_payloads]
    counts = query.recentProgress[0].observedMetrics["quarantined"]
    assert counts.asDict() == {"no_payload": 2, "bad_json": 1, "no_review": 1}


def test_deduplication_keeps_one_message_per_group(spark, awkward_dir):
    groups = statement(
        REVIEWS,
        """
        SELECT book, review, sent_at, list(message_id) AS copies
        FROM reviews JOIN (SELECT message_id, payload FROM review_messages) USING (message_id)
        WHERE review IS NOT NULL GROUP BY payload, sent_at, book, review""",
    )
    groups = run_sql(awkward_dir, groups).to_pylist()
    deduplicated_rows = drop_retried_messages_stream(spark, awkward_dir).collect()
    assert len(deduplicated_rows) == len(groups)
    for group in groups:
        matches = [
            row[:3] for row in deduplicated_rows if row.message_id in group["copies"]
        ]
        assert matches == [(group["book"], group["review"], group["sent_at"])]


def assert_rate_limited(rows, backlog_df, limit):
    assert sorted(row.message_id for row in rows) == [
        row[0] for row in collect_sorted_rows(backlog_df, "message_id")
    ]
    batch_numbers = [row.batch_no for row in rows]
    *earlier_sizes, last_size = map(batch_numbers.count, range(max(batch_numbers) + 1))
    assert (
        min(batch_numbers) == 0
        and last_size <= limit
        and all(0.9 * limit <= size <= limit for size in earlier_sizes)
    )
    sorted_by_offset = [
        (row.partition_no, row.batch_no)
        for row in sorted(rows, key=lambda row: row.log_offset)
    ]
    assert sorted(sorted_by_offset, key=lambda pair: pair[0]) == sorted(
        sorted_by_offset
    )


def test_rate_limit_caps_batches_at_one_fifth_of_backlog(spark, awkward_dir):
    backlog_df = Tables(spark, awkward_dir).read("review_messages")
    assert_rate_limited(
        rate_limited_intake_stream(spark, awkward_dir).collect(),
        backlog_df,
        -(-backlog_df.count() // 5),
    )


def test_backlog_processing_resumes_after_interruption(
    spark, awkward_dir, tmp_path, monkeypatch
):
    topic = Tables(spark, awkward_dir).topic()
    process_backlog = partial(
        intake.work_off_backlog,
        spark,
        topic,
        130,
        f"{tmp_path}/output",
        f"{tmp_path}/checkpoint",
    )
    original_fetch = intake.in_ranges
    fetch_outcomes = iter([True, False])

    def fetch_until_interrupted(messages, ranges):
        if not next(fetch_outcomes):
            raise InterruptedError("made-up stop")
        return original_fetch(messages, ranges)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up stop"
    ):
        patch.setattr(intake, "in_ranges", fetch_until_interrupted)
        process_backlog()
    process_backlog()
    assert_rate_limited(
        intake.read_batches(spark, f"{tmp_path}/output").collect(),
        topic.read(spark),
        130,
    )


def test_new_backlog_messages_are_processed_exactly_once(spark, tmp_path):
    broker = FakeBroker(tmp_path / "topic")
    for num_new_messages in (0, 5, 0, 4):
        if num_new_messages:
            broker.send(*[(at(0), payload("fine"))] * num_new_messages)
        intake.work_off_backlog(
            spark, broker.topic, 3, f"{tmp_path}/output", f"{tmp_path}/checkpoint"
        )
    actual = collect_sorted_rows(
        intake.read_batches(spark, f"{tmp_path}/output"), "log_offset", "batch_no"
    )
    assert actual == list(enumerate([0, 0, 0, 1, 1, 2, 2, 2, 3]))
    assert not list((tmp_path / "checkpoint").rglob("*.parquet"))


def test_metrics_cover_every_batch_of_both_jobs(spark, awkward_dir):
    batch_sizes_sql = statement(
        REVIEWS, "SELECT count(*) AS messages FROM reviews GROUP BY slot ORDER BY slot"
    )
    batch_sizes = run_sql(awkward_dir, batch_sizes_sql)["messages"].to_pylist()
    metrics = sorted(stream_runtime_metrics(spark, awkward_dir).collect())
    for job in ("book_sentiment", "word_trends"):
        batches = [batch for batch in metrics if batch.job == job]
        assert [(batch.batch_id, batch.input_rows) for batch in batches] == list(
            enumerate(batch_sizes)
        )
        assert all(
            batch.duration_ms > 0 and batch.rows_per_second > 0 and batch.state_rows > 0
            for batch in batches
        )
        assert sum(batch.late_rows_dropped for batch in batches) > 0


def test_job_failure_stops_other_jobs_and_preserves_session_conf(spark, tmp_path):
    def fail_batch(_batch_df, _batch_id):
        raise ValueError("made-up failure")

    original_conf = spark.conf.getAll
    broker = FakeBroker(tmp_path / "topic")
    broker.send((at(0), payload("fine")))
    with pytest.raises(StreamingQueryException, match="made-up failure"), Supervisor(
        spark
    ) as supervisor:
        supervisor.add(
            "failing",
            start_foreach_batch(
                broker.topic.stream(spark),
                Deployment.under(f"{tmp_path}/a"),
                fail_batch,
            ),
        )
        supervisor.add(
            "healthy",
            intake.start_parsing(
                broker.topic.stream(spark), Deployment.under(f"{tmp_path}/b")
            ),
        )
        supervisor.await_termination()
    assert spark.streams.active == []
    assert spark.conf.getAll == original_conf


def test_low_parallelism_at_cluster_startup_does_not_reduce_state_partitions():
    default_conf = SimpleNamespace(
        get=lambda _key, *fallback: fallback[0] if fallback else "200"
    )
    sessions = (
        SimpleNamespace(
            conf=default_conf,
            sparkContext=SimpleNamespace(master=master, defaultParallelism=2),
        )
        for master in ("yarn", "local[2]")
    )
    assert list(map(state_partitions, sessions)) == [200, 2]
