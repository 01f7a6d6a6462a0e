"""Small synthetic source tables with edge-case and intentionally malformed values."""

import csv
import datetime
import io
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reelrank.columns import (
    CATEGORY_NAME_COLUMNS,
    DAILY_COUNT_COLUMNS,
    DEMOGRAPHIC_COLUMNS,
    TEXT_COLUMNS,
    USER_CATEGORICAL_COLUMNS,
)

DOUBLE_UNSAFE_INT = 2**53 + 1

USERS = [
    -1,
    0,
    7,
    8,
    9,
    10,
    2**32 + 7,
    DOUBLE_UNSAFE_INT,
    DOUBLE_UNSAFE_INT - 1,
    2**63 - 1,
    -(2**63),
]
VIDEO_IDS = [
    -1,
    0,
    *range(100, 125),
    2**32 + 100,
    DOUBLE_UNSAFE_INT,
    DOUBLE_UNSAFE_INT - 1,
]
RATIOS = [
    None,
    "",
    "NA",
    "NaN",
    "Infinity",
    "1,25",
    "1d",
    "0x10",
    "1e999",
    "\t2",
    "٢",
    "0",
    "-0.0",
]
RATIOS += ["1", "1.0004", " 2.5 ", "+.5", "3.", "15e-1", "-0.5", "10", "10.01", "250"]
TIMES = [
    None,
    "",
    "unknown",
    "2024-04-01",
    "2024-04-01T10:00:00",
    "2024-02-30 10:00:00",
]
TIMES += ["2024-04-01 24:00:00", "2024-04-01 10:00:60", " 2024-04-01 10:00:00"]
TIMES += [
    "2024-04-01 10:00:00Z",
    "2024-04-01 10:00:00.1234567",
    "2024-04-01 10:00:00\n",
]
TIMES += [
    "2024-03-10 02:30:00",
    "2024-02-29 23:59:59.999999",
    "2024-04-07 00:00:00.5",
] * 4
DURATIONS = [None, math.nan, 0.0, 1500.0, 1500.0, 7000.5, 9000.0, 60000.0, 123456.0]
LABELS = [
    None,
    "nan",
    "",
    "a",
    "a ",
    "A",
    "é",
    "e\u0301",
    "～",
    "😀",
    "it's",
    "[1,10)",
    "10",
]
WORDS = [
    "Cat",
    "cat,",
    "DOG!",
    "the",
    "a",
    "x",
    "fish_1",
    "a,b",
    "搞笑",
    "日",
    "ЁЖ",
    "½½",
    "e\u0301e",
]
WORDS += [
    "😀😀",
    "𠀀",
    "𠀀𠀁",
    "one\u200btwo",
    "up\u00a0down",
    "l\u2028r",
    "tab\tbed",
    'say "hi"',
]
WORDS += ["two\nlines", "dos\r\nline", "back\\slash", "No\x1cWay", "NULL"]
BAD_IDS = [None, "", "id12", "1e19", "9223372036854775808", "NaN", "1 2"]
COUNTS = [None, 0, 1, 126, 127, 40000, 2**33]
CSV_FIELD_VALUES = [
    "",
    "NA",
    "N/A",
    "None",
    "nan",
    " NA",
    "7",
    " 7 ",
    "1,204",
    "2.5",
    "1e2",
    "x",
    "-3",
]


def write_edge_case_tables(output_dir: Path, seed: int = 5) -> None:
    """Write all source tables. One hot user and one hot video account for a third of each log."""
    rng = random.Random(seed)
    tables = {
        "train_views": _log(rng, 400, USERS[:-2], VIDEO_IDS[:-4]),
        "test_views": _log(rng, 200, USERS[2:], VIDEO_IDS),
        "user_profiles": _generate_profiles(rng),
        "video_captions": _generate_captions(rng),
        "video_daily": _generate_daily_stats(rng),
        "csv_deliveries": _generate_deliveries(rng),
        "stop_words": pa.table({"word": ["the", "a", "up", "it's"]}),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")


def _table(rng, num_rows, columns) -> pa.Table:
    """Generate random rows from ``{name: (type, choices)}``, with out-of-order ``row_id`` values."""
    values = {
        name: pa.array(rng.choices(pool, k=num_rows), dtype)
        for name, (dtype, pool) in columns.items()
    }
    return pa.table({"row_id": rng.sample(range(5 * num_rows), num_rows), **values})


def _with_hot_key(keys):
    return [*keys, *[keys[3]] * (len(keys) // 2)]


def _make_id_strings(ids):
    formatted_ids = [
        template.format(id_) for id_ in ids for template in ("{}", " {} ", "{}.9")
    ]
    return [*BAD_IDS, "1.01e2", *formatted_ids]


def _make_texts(rng):
    sentences = [" ".join(rng.choices(WORDS, k=rng.randint(1, 9))) for _ in range(40)]
    return [None, "", " ", *sentences]


def _log(rng, num_rows, users, videos) -> pa.Table:
    ratios = RATIOS + [f"{rng.expovariate(0.8):.4f}" for _ in range(40)]
    columns = {
        "user_id": (pa.int64(), _with_hot_key(users)),
        "video_id": (pa.int64(), _with_hot_key(videos)),
        "watch_ratio": (pa.string(), ratios),
        "view_time": (pa.string(), TIMES),
        "video_duration": (pa.float64(), DURATIONS),
    }
    views = _table(rng, num_rows, columns)
    duplicates = views.slice(0, 30).set_column(
        0, "row_id", pa.array(range(10 * num_rows, 10 * num_rows + 30))
    )
    return pa.concat_tables([duplicates, views])


def _generate_profiles(rng) -> pa.Table:
    columns = {
        "user_id": (pa.int64(), [None, 55, *USERS[1:-1]]),
        **dict.fromkeys(
            [*USER_CATEGORICAL_COLUMNS, "age_range"], (pa.string(), LABELS)
        ),
        "is_creator": (pa.int64(), [None]),
        "is_streamer": (pa.int64(), [-127, 126]),
        "follow_user_num": (pa.int64(), [-128, 0]),
        "fans_user_num": (pa.int64(), COUNTS),
        "friend_user_num": (pa.int64(), COUNTS),
        "register_days": (pa.int64(), COUNTS),
        **dict.fromkeys(DEMOGRAPHIC_COLUMNS, (pa.int64(), [None, -10, -2, 0, 2, 10])),
    }
    return _table(rng, 16, columns)


def _generate_captions(rng) -> pa.Table:
    columns = {
        "video_id": (pa.string(), _make_id_strings(VIDEO_IDS)),
        **dict.fromkeys(TEXT_COLUMNS, (pa.string(), _make_texts(rng))),
        **dict.fromkeys(CATEGORY_NAME_COLUMNS, (pa.string(), LABELS)),
    }
    return _table(rng, 70, columns)


def _generate_daily_stats(rng) -> pa.Table:
    columns = {
        "video_id": (pa.int64(), [None, *VIDEO_IDS[1:]]),
        "stat_date": (pa.date32(), [None, datetime.date(2024, 4, 1)]),
        "author_id": (
            pa.int64(),
            [None, 0, 3, 20, DOUBLE_UNSAFE_INT, DOUBLE_UNSAFE_INT - 1],
        ),
        **dict.fromkeys(DAILY_COUNT_COLUMNS, (pa.int64(), COUNTS)),
        "collect_cnt": (pa.float64(), [None, math.nan, 2.0]),
    }
    return _table(rng, 70, columns)


def _generate_deliveries(rng) -> pa.Table:
    user_ids = _make_id_strings([*USERS, 77])
    video_ids = _make_id_strings([*VIDEO_IDS, 500, 501, 502])
    feeds = {
        "views": {
            "user_id": user_ids,
            "video_id": video_ids,
            "watch_ratio": RATIOS,
            "time": TIMES,
            "video_duration": CSV_FIELD_VALUES,
        },
        "users": {
            "user_id": user_ids,
            "onehot_feat3": CSV_FIELD_VALUES,
            "a.b`c": ["1", " +2", ""],
            "Share": ["1", "9223372036854775808"],
            "share": LABELS,
            "": ["NA"],
        },
        "captions": {
            "video_id": video_ids,
            **dict.fromkeys(TEXT_COLUMNS, _make_texts(rng)),
            **dict.fromkeys(CATEGORY_NAME_COLUMNS, LABELS),
        },
        "daily": {
            "video_id": video_ids,
            "author_id": user_ids,
            **dict.fromkeys(DAILY_COUNT_COLUMNS, CSV_FIELD_VALUES),
        },
        "ratings": {"video_id": video_ids, "stars": CSV_FIELD_VALUES},
    }
    files = [
        (feed, _generate_csv_body(rng, value_pools, n))
        for feed, value_pools in feeds.items()
        for n in range(7)
    ]
    files += [(feed, "") for feed in feeds]
    rng.shuffle(files)
    rows = [
        {"file_id": 3 * n, "feed": feed, "body": body}
        for n, (feed, body) in enumerate(files)
    ]
    return pa.Table.from_pylist(rows[::-1] + rows[::3])


def _generate_csv_body(rng, value_pools, file_index) -> str:
    """Generate CSV text. File 0 is header-only, 1 and 2 omit a column, and 3 duplicates a column name."""
    header = [*value_pools, "extra"]
    if file_index in (1, 2):
        header.pop(0 if file_index == 1 else -2)
    if file_index == 3:
        header.append(header[0])
    rng.shuffle(header)

    buffer = io.StringIO()
    line_end = rng.choice(["\n", "\r\n"])
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    writer = csv.writer(buffer, lineterminator=line_end, quoting=quoting)
    writer.writerow(header)
    for _ in range(file_index * 4):
        record = [
            rng.choice(value_pools.get(name, CSV_FIELD_VALUES)) for name in header
        ] + ["beyond the header"]
        writer.writerow(record[: rng.choice([0, 1, len(record), *[len(header)] * 9])])
    return buffer.getvalue().removesuffix(rng.choice(["", line_end]))
