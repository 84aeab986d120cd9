"""Small synthetic input tables with far more edge cases than real data.

They contain ties, nulls, duplicates and boundary values. The data is skewed, with a third of the rows
belonging to one book, and the timestamps cross midnight.
"""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta

from tests.support import LEXICON, payload

START = datetime(2024, 3, 9, 23, 45)
MINUTE = timedelta(minutes=1)

TITLES = ["Dune"] * 7 + [
    "dune",
    " Dune\t",
    "Émile",
    "ÉMILE",
    "1984",
    "N/A",
    "",
    None,
    'A "B", C',
    "📚",
    "ｚ",
]
CATEGORIES = ["Fiction", "Fiction", "Travel", "", None]
PHRASES = [
    *LEXICON.polarities,
    *(
        "not good",
        "very awful",
        "very very great",
        "not. Bad",
        "good.Bad",
        "GOOD!",
        "awful awful",
    ),
    *(
        "good and zesty",
        "zesty and brisk",
        "dull and bad",
        "brisk and brisk",
        "the and odd",
        "very and dull",
    ),
    *(
        "sand worm",
        "spice melange",
        "melange trade",
        "the",
        "The,",
        "(it's)",
        "it's",
        "a",
        "x y",
        "nan",
    ),
    *(
        "no\N{NO-BREAK SPACE}break",
        "ÉCLAT",
        "e\N{COMBINING ACUTE ACCENT}clat",
        "📚",
        "📚📚",
        "ｚｚ",
        "好书",
    ),
    *('said "Plot"', "back\\slash", "1,2"),
]
SEPARATORS = [" "] * 6 + ["  ", "\t", "\n", "\r\n", "\v", "\f"]
TINY_TEXTS = [None, "", "    ", "bad", "NA", "None", "zesty brisk", "dull, zesty"]
BROKEN_PAYLOADS = [
    *(
        None,
        b"",
        b"  ",
        b"plain text",
        b"\x80\xfe",
        b"{}",
        b"[]",
        b"null",
        b'{"book": "Dune", "review": "cut',
    ),
    *(
        b'{"Book": "Dune", "Review": "good"}',
        b'{"review": "good book"}',
        b'{"book": 1984, "review": 12345}',
    ),
]
MEANS = [None, math.nan, 0.0, 1.0, -1.0, 0.125]
MEANS += [
    value
    for bound in (0.6, 0.3, -0.3, -0.6)
    for value in (bound, math.nextafter(bound, -1))
]


def build_tables() -> dict[str, list[tuple]]:
    rng = random.Random(5)
    export_rows = _generate_export_rows(rng)
    files = _generate_result_files(rng)
    modifiers = LEXICON.modifiers.items()
    return {
        "review_rows": export_rows,
        "review_files": _generate_csv_files(rng, export_rows),
        "review_messages": _generate_messages(rng, export_rows),
        "sink_files": files,
        "trend_updates": [_random_trend_update(rng, len(files)) for _ in range(1500)],
        "sentiment_updates": [
            _random_sentiment_update(rng, len(files)) for _ in range(700)
        ],
        "sentiment_lexicon": [
            (word, value, "polar") for word, value in LEXICON.polarities.items()
        ]
        + [
            (word, factor, "negator" if factor < 0 else "intensifier")
            for word, factor in modifiers
        ],
        "stop_words": [
            ("the", 1),
            ("the", 1),
            ("the", 2),
            ("and", 1),
            ("it's", 2),
            ("very", 2),
        ],
    }


def _random_text(rng: random.Random) -> str | None:
    if rng.random() < 0.12:
        return rng.choice(TINY_TEXTS)
    phrases = rng.choices(PHRASES, k=rng.randint(1, 5))
    if rng.random() < 0.03:
        phrases += [f"long{number}" for number in rng.sample(range(110), 70)]
    return "".join(phrase + rng.choice(SEPARATORS) for phrase in phrases)


def _generate_export_rows(rng: random.Random) -> list[tuple]:
    dates = [
        None,
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(1970, 1, 1),
        datetime(2023, 12, 31, 23, 59),
    ]
    dates += [datetime(2024, month, 1) for month in (1, 2, 4)]
    records = [
        (
            rng.choice(TITLES),
            rng.choice(["U1", None]),
            rng.choice([None, 0, 10, 1, 2, 3, 4, 5, 5]),
            rng.choice(dates),
            rng.choice(CATEGORIES),
            _random_text(rng),
        )
        for _ in range(420)
    ]
    records += rng.sample(records, 30)
    return [
        (row_id, *record)
        for row_id, record in zip(rng.sample(range(-500, 10**6), len(records)), records)
    ]


def _generate_messages(rng: random.Random, export_rows: list[tuple]) -> list[tuple]:
    bodies = [
        payload(text or "nan", title or "nan")
        for _, title, *_, text in export_rows[20:]
    ]
    bodies += [
        payload(_random_text(rng), rng.choice([None, ""])) for _ in range(15)
    ] + BROKEN_PAYLOADS
    bodies.append(
        json.dumps(
            {"meta": {"review": "inner"}, "review": "ÉCLAT 📚📚"}, ensure_ascii=False
        ).encode()
    )
    deliveries = []
    for body in bodies:
        # Arrivals span five ten-minute buckets, split by a long idle gap.
        arrived_at = (
            START
            + rng.choice([*range(8, 24), *range(62, 80)]) * MINUTE
            + rng.randrange(3) * MINUTE / 3
        )
        sent_at = arrived_at - rng.choice([0] * 12 + [-0.5, 1, 3, 5, 21, 62]) * MINUTE
        deliveries.append((arrived_at, sent_at, body))
    deliveries += [
        (arrived_at + MINUTE, *rest) for arrived_at, *rest in rng.sample(deliveries, 25)
    ]

    offsets = {0: 0, 1: 2**20 - 40, 7: 2**40}
    messages = []
    for message_id, (arrived_at, sent_at, body) in enumerate(
        sorted(deliveries, key=lambda delivery: delivery[0])
    ):
        partition = rng.choice(list(offsets))
        offsets[partition] += rng.choice([1] * 20 + [2, 9])
        messages.append(
            (
                message_id,
                "book_reviews",
                partition,
                offsets[partition],
                None,
                body,
                sent_at,
                arrived_at,
            )
        )
    rng.shuffle(messages)
    return messages


def _generate_csv_files(rng: random.Random, export_rows: list[tuple]) -> list[tuple]:
    columns = [
        "Title",
        "reviewer",
        "review/score",
        "review/time",
        "category",
        "review/text",
    ]
    headers = [
        columns,
        [f" {name} " for name in reversed(columns)],
        columns[:-1],
        ["title", "review/text"],
        columns + ["x"],
    ]
    contents = [
        "",
        "\n\r\n",
        "Title,review/text",
        '\r\nTitle,"review/text"\r\n""\r\n \r\n,\r\n,,\r\n',
    ]
    for header in headers:
        output = io.StringIO()
        writer = csv.writer(output, lineterminator=rng.choice(["\n", "\r\n"]))
        writer.writerow(header)
        for _, title, reviewer, _, _, category, text in rng.sample(export_rows, 25):
            score = rng.choice(["5", "-1", "", "4.5", "five", "3000000000"])
            epoch_seconds = rng.choice(
                ["1710036000", "-1", "", "1e3", "99999999999999999999"]
            )
            fields = dict(
                zip(columns, [title, reviewer, score, epoch_seconds, category, text])
            )
            record = [fields.get(name.strip(), "other") for name in header]
            writer.writerow(rng.choice([record] * 8 + [record[:-1], record + [""], []]))
        contents.append(output.getvalue())
    contents += [contents[4], contents[4].rstrip("\r\n"), ""]
    return [
        (100 - index, f"export {index} 50%+[a].csv", content)
        for index, content in enumerate(contents)
    ]


def _generate_result_files(rng: random.Random) -> list[tuple]:
    path_templates = ["{}.parquet"] * 9 + [
        "old/{}.parquet",
        "_temporary/{}.parquet",
        ".{}.parquet.crc",
        "{}.PARQUET",
    ]
    files = []
    for file_id in range(130):
        sink = rng.choice(["trends"] * 2 + ["sentiment"] * 7 + ["other"])
        path = f"{sink}/{rng.choice(path_templates).format(rng.random())}"
        modified_at = START + rng.randrange(6) * MINUTE
        files.append(
            (
                file_id,
                sink,
                path,
                modified_at,
                rng.choice([900] * 12 + [0]),
                rng.random() > 0.15,
            )
        )
    return files


def _random_window(rng: random.Random, minutes: int) -> dict | None:
    start = START + rng.randrange(5, 25) * MINUTE
    valid_window = {"start": start, "end": start + minutes * MINUTE}
    return rng.choice(
        [valid_window] * 12
        + [None, valid_window | {"start": None}, valid_window | {"end": None}]
    )


def _random_trend_update(rng: random.Random, num_files: int) -> tuple:
    word = rng.choice(
        [
            None,
            "",
            "x",
            "📚",
            "the",
            "The",
            "it's",
            "📚📚",
            "ｚｚ",
            *(f"w{n}" for n in range(9)),
        ]
    )
    word, token = rng.choice(
        [(word, None), (word, None), (None, word), (word, "unused")]
    )
    return (
        rng.randrange(num_files + 2),
        _random_window(rng, 2),
        word,
        token,
        rng.choice([None, 1, 2, 3, 4, 5]),
    )


def _random_sentiment_update(rng: random.Random, num_files: int) -> tuple:
    return (
        rng.randrange(num_files + 2),
        _random_window(rng, 3),
        rng.choice(TITLES),
        rng.choice(MEANS),
    )
