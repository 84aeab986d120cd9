"""Tests for reading, loading and publishing CSV files. All reviews are synthetic test data."""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql import functions as F

from shelfpulse import schemas
from shelfpulse.functions.csv_text import unquote
from shelfpulse.jobs import load
from shelfpulse.jobs.publish import publish_files
from shelfpulse.operators.messages import decode_messages
from shelfpulse.plans import publishing
from shelfpulse.session import settings
from shelfpulse.sources import review_csv
from shelfpulse.sources.large_csv import assemble_records
from shelfpulse.sources.topics import FolderTopic
from shelfpulse.storage.parquet import create_local_df
from tests.support import collect_sorted_rows, write_tables

HEADER = "Title,review/text\n"


def write_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(folder)


def random_csv(rng):
    output = io.StringIO()
    line_terminator = rng.choice(["\n", "\r\n"])
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(output, lineterminator=line_terminator, quoting=quoting)
    writer.writerow(["Title", "two\nlines", "review/text"])
    tokens = ['"', '""', ",", "\n", "\n\n", "\r\n", "\r", "\\", " ", "é", "📚", "word"]
    for _ in range(150):
        num_cells = rng.randint(0, 4)
        writer.writerow(
            "".join(rng.choices(tokens, k=rng.randint(0, 6))) for _ in range(num_cells)
        )
    return output.getvalue()


@pytest.mark.parametrize(
    "whole_file_bytes", [review_csv.WHOLE_FILE_BYTES, 10], ids=["whole", "split"]
)
def test_records_match_stdlib_csv_parser(spark, tmp_path, whole_file_bytes):
    rng = random.Random(1)
    files = {f"{i}.csv": random_csv(rng) for i in range(4)}
    files |= {
        "header only.csv": "\n\n" + HEADER,
        "no line end.csv": HEADER + 'a,"b\nc"',
    }
    parsed = {
        name: [*filter(None, csv.reader(io.StringIO(text, newline="")))]
        for name, text in files.items()
    }
    expected = [
        (name, rows[0], cells)
        for name, rows in sorted(parsed.items())
        for cells in rows[1:] or [None]
    ]

    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        records_df = review_csv.read_records(
            spark, [write_files(tmp_path, files)], whole_file_bytes
        )
        actual = records_df.select(
            "file_name", "place", "header", F.transform("cells", unquote)
        ).collect()
    assert [
        (name, header, cells) for name, _, header, cells in sorted(actual)
    ] == expected


def test_split_read_matches_whole_file_read_with_malformed_quoting(spark, tmp_path):
    rng = random.Random(2)
    tokens = ['"', '"', '""', ",", ",", "\n", "\n", "\r\n", "word", '5" tall']
    files = {
        f"{i}.csv": HEADER + "".join(rng.choices(tokens, k=3000)) + 'end"\n'
        for i in range(4)
    }
    files["stray.csv"] = HEADER + 'stray,5" tall\n' + 'next,"two\nlines"\n' * 200
    files["never closed.csv"] = HEADER + 'open,"quote\n' + "next,fine\n" * 200
    folder = write_files(tmp_path, files)

    def read_sorted_records(whole_file_bytes):
        records_df = review_csv.read_records(spark, [folder], whole_file_bytes).select(
            "file_name", "place", "record"
        )
        return [(name, record) for name, _, record in sorted(records_df.collect())]

    split_conf = {
        "spark.sql.files.maxPartitionBytes": "700",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
    }
    with settings(spark, split_conf | {"spark.sql.files.openCostInBytes": "1"}):
        assert read_sorted_records(whole_file_bytes=10) == read_sorted_records(
            review_csv.WHOLE_FILE_BYTES
        )
        lines_df = spark.read.text(f"{folder}/never closed.csv", lineSep="\n")
        assert assemble_records(lines_df).count() == lines_df.count()


def test_load_handles_long_cells_bom_unescaped_quotes_and_gzip(spark, tmp_path):
    long_text = 'say "so"\n' * 50_000
    folder = write_files(
        tmp_path / "in",
        {
            "long.csv": HEADER + 'long,"' + long_text.replace('"', '""') + '"',
            "marked.csv": "\N{BYTE ORDER MARK}" + HEADER + 'stray,5" tall\nnext,fine\n',
            "packed.csv.gz": gzip.compress(f"{HEADER}packed,fine".encode()),
        },
    )
    load.load_new_files(spark, folder, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert collect_sorted_rows(
        load.read_loaded(spark, f"{tmp_path}/out"), "title", "review_text"
    ) == [
        ("long", long_text),
        ("next", "fine"),
        ("packed", "fine"),
        ("stray", '5" tall'),
    ]


def test_unpacks_archived_exports_with_duplicate_names(spark, tmp_path):
    archive = [
        (-1, "same.csv", HEADER + "one,fine"),
        (2, "same.csv", HEADER + "two,fine"),
    ]
    files_df = create_local_df(spark, archive, schemas.REVIEW_FILES)
    review_csv.unpack_files(files_df, f"{tmp_path}/exports")
    records_df = review_csv.with_archived_names(
        review_csv.read_exports(spark, f"{tmp_path}/exports"), files_df, "record"
    )
    assert collect_sorted_rows(records_df, "file_name", "record") == [
        ("same.csv", "one,fine"),
        ("same.csv", "two,fine"),
    ]


def test_supports_export_names_that_are_invalid_file_names(spark, tmp_path):
    name = "отзывы/📚" * 25
    tables_dir = write_tables(
        tmp_path, review_files=[(1, name, HEADER + "Dune,fine sand\ntoo,many,cells\n")]
    )
    assert collect_sorted_rows(publishing.publish_review_files(spark, tables_dir)) == [
        ("Dune", "fine sand")
    ]
    assert collect_sorted_rows(
        publishing.skipped_export_records(spark, tables_dir), "file_name", "copies"
    ) == [(name, 1)]
    assert collect_sorted_rows(
        publishing.load_review_files(spark, tables_dir), "file_name", "title"
    ) == [(name, "Dune")]
    assert collect_sorted_rows(
        publishing.review_files_end_to_end(spark, tables_dir), "name"
    ) == [("Dune",), ("fine",), ("sand",)]


def test_detects_empty_files_with_special_characters_in_path(spark, tmp_path):
    folder = write_files(
        tmp_path / "in [1]",
        {"é %20+[a].csv": HEADER, "deep/ü %20+[b].csv": "", "_hidden": ""},
    )
    actual_df = review_csv.read_exports(spark, folder).select(
        "file_name", F.isnull("header")
    )
    assert collect_sorted_rows(actual_df) == [
        ("é %20+[a].csv", False),
        ("ü %20+[b].csv", True),
    ]


def test_loads_each_file_once_and_quarantines_records_with_extra_cells(spark, tmp_path):
    output = f"{tmp_path}/out"
    checkpoint = f"{tmp_path}/checkpoint"
    folder = write_files(
        tmp_path / "in", {"a [1].csv": HEADER + "one,fine\ntoo,many,cells\n"}
    )
    load.load_new_files(spark, folder, output, checkpoint)
    write_files(tmp_path / "in", {"later/b.csv": "review/text, Title \nfine,two\n"})
    for _ in range(2):
        load.load_new_files(spark, folder, output, checkpoint)

    assert collect_sorted_rows(
        load.read_loaded(spark, output), "file_name", "title"
    ) == [("a [1].csv", "one"), ("b.csv", "two")]
    assert collect_sorted_rows(load.read_quarantined(spark, output)) == [
        ("a [1].csv", "too,many,cells")
    ]


@pytest.mark.parametrize(
    ("cap", "books"), [(None, ["1984", "nan", "z"]), (2, ["nan", "z"])]
)
def test_publish_skips_and_reports_invalid_records_and_files(
    spark, tmp_path, cap, books
):
    files = {
        "a.csv": HEADER + "x,y,z\nx,y,z\nz,fine\nN/A\n",
        "b.csv": "Title,other\nno,text\nnone,here\n",
        "c.csv": HEADER + "1984,fine\n",
        "d.csv": "",
    }
    topic = FolderTopic(f"{tmp_path}/topic")
    report = publish_files(
        spark, write_files(tmp_path / "in", files), topic, f"{tmp_path}/reports", cap
    )

    assert (report.sent, report.skipped_records, report.skipped_files) == (
        len(books),
        2,
        2,
    )
    assert collect_sorted_rows(
        decode_messages(topic.read(spark)), "book", "msg_key"
    ) == [(book, None) for book in books]
    assert collect_sorted_rows(
        spark.read.parquet(report.details), "file_name", "reason", "record"
    ) == [
        ("a.csv", "too_many_cells", "x,y,z"),
        ("b.csv", "missing_column", None),
        ("d.csv", "empty", None),
    ]
