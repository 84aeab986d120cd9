"""End-to-end CLI tests, from CSV input to serving tables."""

import argparse
from datetime import datetime, timedelta
from types import SimpleNamespace

import pytest

from shelfpulse.cli import arguments, batches, build_parser, main, streams
from shelfpulse.jobs import backfill, load
from shelfpulse.jobs.compaction import CompactedTrends, SentimentTable
from shelfpulse.jobs.dashboards import SentimentDashboard, TrendDashboard
from shelfpulse.streaming.intake import read_batches
from shelfpulse.streaming.sentiment import read_book_sentiment
from shelfpulse.streaming.supervision import read_metrics
from tests.support import FakeBroker, at, payload, collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path, awkward_dir):
    """Return a CLI runner that expands ``~`` to a temp directory with one CSV file and ``@`` to the tables directory."""
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "a.csv").write_text(
        "Title,review/text\nDune,great sand and their sand\nEmma,not good\n"
    )

    def run_command(command_line):
        main(
            [
                arg.replace("~", str(tmp_path)).replace("@", awkward_dir)
                for arg in command_line.split()
            ]
        )

    return run_command


def test_csv_to_trend_dashboard(spark, run, tmp_path):
    run("publish ~/csv --topic ~/topic --reports ~/reports")
    run(
        "trends --source ~/topic --start earliest --once --output ~/trends --checkpoint ~/state --metrics ~/metrics"
    )
    run("trend-dashboard ~/trends --output ~/served")
    run("compact-trends ~/trends --output ~/compacted")
    run("inventory --trends ~/trends --sentiment ~/absent --output ~/inventory")

    counts = set(
        collect_sorted_rows(
            CompactedTrends(spark, f"{tmp_path}/compacted").read(), "word", "word_count"
        )
    )
    assert counts == {("sand", 2), ("great", 1), ("their", 1), ("not", 1), ("good", 1)}
    top_words = set(
        collect_sorted_rows(
            TrendDashboard(spark, f"{tmp_path}/served").top_10(), "word", "word_count"
        )
    )
    assert top_words == {("sand", 2), ("great", 1), ("good", 1)}
    assert collect_sorted_rows(
        read_metrics(spark, f"{tmp_path}/metrics"), "job", "input_rows"
    ) == [("trends", 2)]
    assert spark.read.parquet(f"{tmp_path}/inventory").where(
        "is_read"
    ).count() in range(1, 6)


def test_csv_to_sentiment_dashboard(spark, run, tmp_path):
    run("publish ~/csv/a.csv --topic ~/topic --reports ~/reports")
    run(
        "sentiment --source ~/topic --start earliest --once --output ~/means --checkpoint ~/state"
        " --lexicon @/sentiment_lexicon.parquet --modifiers"
    )
    run("sentiment-dashboard ~/means --output ~/served")
    run("merge-sentiment ~/means --output ~/merged --since 2020-01-01")

    latest_df = SentimentDashboard(spark, f"{tmp_path}/served").latest()
    assert collect_sorted_rows(latest_df, "book", "avg_sentiment") == [
        ("Dune", 1.0),
        ("Emma", -0.25),
    ]
    assert SentimentTable(spark, f"{tmp_path}/merged").read().count() == 6


def test_dashboards_are_independent_of_state_partition_count(spark, run, tmp_path):
    broker = FakeBroker(tmp_path / "topic")
    for _ in range(2):
        broker.send(*((at(0), payload(f"good w{n}", f"b{n}")) for n in range(90)))
    results = []
    for num_partitions in (4, 64):
        for job, dashboard in (
            ("trends", "trend-dashboard"),
            ("sentiment", "sentiment-dashboard"),
        ):
            run(
                f"{job} --source ~/topic --start earliest --once --batch-files 1 --state-partitions {num_partitions}"
                f" --output ~/{num_partitions}/{job} --checkpoint ~/{num_partitions}/{job}-state"
            )
            run(
                f"{dashboard} ~/{num_partitions}/{job} --output ~/{num_partitions}/{dashboard}"
            )
        words_df = TrendDashboard(
            spark, f"{tmp_path}/{num_partitions}/trend-dashboard"
        ).top_100()
        books_df = SentimentDashboard(
            spark, f"{tmp_path}/{num_partitions}/sentiment-dashboard"
        ).series()
        results.append((collect_sorted_rows(words_df), collect_sorted_rows(books_df)))
    assert results[0] == results[1] and list(map(len, results[0])) == [100, 3 * 90]


def test_refresh_loop_logs_failure_and_continues(
    spark, run, tmp_path, monkeypatch, caplog
):
    spark.range(1).write.parquet(f"{tmp_path}/trends")
    pending_fixes = [spark.sql("SELECT 'sand' AS word, 2L AS count")]

    def fake_sleep(_seconds):
        if not pending_fixes:
            raise KeyboardInterrupt
        pending_fixes.pop().write.mode("overwrite").parquet(f"{tmp_path}/trends")

    monkeypatch.setattr(batches, "time", SimpleNamespace(sleep=fake_sleep))
    with pytest.raises(KeyboardInterrupt):
        run("trend-dashboard ~/trends --output ~/served --every")
    assert "Could not refresh" in caplog.text
    assert collect_sorted_rows(
        TrendDashboard(spark, f"{tmp_path}/served").top_10(), "word"
    ) == [("sand",)]


def test_custom_scorer_with_one_file_per_micro_batch(spark, run, tmp_path):
    for _ in range(2):
        run("publish ~/csv --topic ~/topic --reports ~/reports")
    run(
        "custom-sentiment --source ~/topic --start earliest --once --output ~/means --checkpoint ~/state"
        " --function builtins:len --batch-files 1 --metrics ~/metrics"
    )
    sentiment_df = read_book_sentiment(spark, f"{tmp_path}/means")
    assert set(collect_sorted_rows(sentiment_df, "book", "avg_sentiment")) == {
        ("Dune", 25.0),
        ("Emma", 8.0),
    }
    assert collect_sorted_rows(
        read_metrics(spark, f"{tmp_path}/metrics"), "batch_id", "input_rows"
    ) == [(0, 2), (1, 2)]


def test_run_all_jobs_resume_independently_from_checkpoints(spark, run, tmp_path):
    run_all_command = "run-all ~/csv --topic ~/topic --lexicon @/sentiment_lexicon.parquet --home ~/home"
    run(run_all_command)
    run("publish ~/csv --topic ~/topic --reports ~/reports")
    run(
        "trends --source ~/topic --once --output ~/home/trends/output --checkpoint ~/home/trends/checkpoint"
    )
    run(f"{run_all_command} --output ~/totals")
    totals_df = spark.read.parquet(f"{tmp_path}/totals").where(
        "name IN ('sand', 'Dune')"
    )
    assert collect_sorted_rows(totals_df) == [
        ("book", "Dune", 3, 1.0),
        ("word", "sand", 6, None),
    ]


def test_audit_and_load_commands(spark, run, tmp_path):
    (tmp_path / "csv" / "b.csv").touch()
    run("audit ~/csv --output ~/audit")
    run("load ~/csv --output ~/table --checkpoint ~/state")
    audit_df = spark.read.parquet(f"{tmp_path}/audit")
    assert collect_sorted_rows(audit_df, "file_name", "status", "publishable") == [
        ("a.csv", "ok", 2),
        ("b.csv", "empty", 0),
    ]
    assert load.read_loaded(spark, f"{tmp_path}/table").count() == 2


def test_export_to_backfilled_tables(spark, run, tmp_path):
    run("publish-export --export @/review_rows.parquet --topic ~/topic --cap 30")
    run("backlog --source ~/topic --output ~/taken --checkpoint ~/state --limit 20")
    run("backfill-trends --source ~/topic --output ~/trends --until 2020-01-01")
    run("backfill-vocabulary --source ~/topic --output ~/sketches --since 2020-01-01")
    run(
        "backfill-sentiment --source ~/topic --output ~/rollup --lexicon @/sentiment_lexicon.parquet"
    )

    assert collect_sorted_rows(
        read_batches(spark, f"{tmp_path}/taken").groupBy("batch_no").count()
    ) == [(0, 20), (1, 10)]
    assert backfill.read_word_trends(spark, f"{tmp_path}/trends").count() == 0
    assert backfill.read_vocabulary_sketches(spark, f"{tmp_path}/sketches").count() == 1
    assert backfill.read_sentiment_rollup(spark, f"{tmp_path}/rollup").count() > 0


def test_report_command_prints_to_stdout(run, capsys):
    run("report watermark_delay_loss --tables @")
    assert "late_share" in capsys.readouterr().out


def test_long_running_job_defaults():
    parser = build_parser()
    args = parser.parse_args(
        "trends --source kafka://host:9092 --output out --checkpoint state".split()
    )
    assert (args.start, args.trigger, args.watermark) == (
        "latest",
        timedelta(minutes=1),
        timedelta(minutes=3),
    )
    assert parser.parse_args(
        "trend-dashboard in --output out --every".split()
    ).every == timedelta(seconds=30)


@pytest.mark.parametrize(
    "command", [command.name for command in (*streams.COMMANDS, *batches.COMMANDS)]
)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert command in capsys.readouterr().out


def test_parses_duration_and_timestamp_arguments():
    assert arguments.duration("90 seconds") == timedelta(seconds=90)
    assert (
        arguments.utc_time("2024-06-01T02:00+02:00")
        == arguments.utc_time("2024-06-01")
        == datetime(2024, 6, 1)
    )
    with pytest.raises(argparse.ArgumentTypeError):
        arguments.duration("soon")
