"""Small edge-case datasets for every input table.

All data is synthetic, including the malformed CSV lines.
"""

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from destirank.schema import SESSIONS, TABLES, TEXT_ATTRIBUTES, TRAIN_USERS

NAN = float("nan")
TRAIN_IDS = [
    "NULL",
    "",
    " u1",
    "U1",
    "ü1",
    "both",
    *(f"u{index}" for index in range(60)),
]
TEST_IDS = [
    "both",
    "crawler",
    'a,"b"',
    "two\nlines",
    "back\\slash ",
    "#hash",
    *(f"t{index}" for index in range(8)),
]
DESTINATIONS = ["nobooking"] * 4 + ["US", "US", "us", "US ", "NA", "Ünï", "", "other"]
DATES = [
    "2021-03-04",
    "2023-11-30",
    "2016-13-45",
    "0000-00-00",
    "2021-03-04\n",
    " 2021-03-04",
    "٢٠٢١-٠٣-٠٤",
    "soon",
]
TIMESTAMPS = [20210304101500, 20231130000000, 20210304, 20210, 0, -2021030410]
AGES = [None, NAN, -3.7, -0.5, 0.0, 18.0, 25.5, 31.0, 47.0, 64.0, 99.9, 100.0, 2014.0]
TEXTS = [None, "", "-unknown-", "+first", "a", "A", "a ", "é", "é", "�", "\U0001f30d"]
EVENT_VALUES = [
    None,
    "NULL",
    "null",
    "",
    "-unknown-",
    "Phone",
    "phone",
    "v1.2",
    "a`b",
    "id",
    "secs_elapsed",
    "x" * 300,
]
SECONDS = [None, NAN, 0.1, 0.2, 0.7, -0.25, -12.0, 3.0, 10.75, 0.000001, 1999999.99]
MODELS = ["legacy_trees", "LEGACY_TREES", "a/b=c%20", "Ünï +", "007", ""]

_USER_LINE = "{},2022-05-06,{},,FEMALE,{},basic,{},en,seo,NA,web,Phone,{},{}"
USER_LINES = [
    _USER_LINE.format(*fields)
    for fields in [
        ("u1", 20220506, "31.5", 0, "plain", "US"),
        ("u1", 20220506, "n/a", "+3", '"a, ""b"""', "Ünï"),
        ("u2", -9223372036854775808, "1e2", '""', " padded ", "us"),
        ("new", 20220506, '"None"', "", "x" * 20_000, "nobooking"),
        ("new", 20220506, 4, 1, '"' + 'y""' * 10_000 + '"', "US"),
        ("NULL", 20220506, 4, 1, "no id", "US"),
        ("u3", 20220506, 4, 1, "no outcome", "NA"),
        ("u3", 9223372036854775808, 4, 1, "too large", "US"),
        ("u3", 20220506, " 4", 1, "space in a number", "US"),
        ("u3", 20220506, "Infinity", 1, "word for a number", "US"),
        ("", 20220506, 4, "1.0", "bad number before gap", "US"),
        ("u3", 20220506, 4, 1, '"unclosed', "US"),
        ("u3", 20220506, 4, 1, "one,too many", "US"),
    ]
] + ["", " ", "u4,2022"]
SESSION_LINES = [
    "crawler,search,view,page,Phone,0.6",
    "crawler,search,view,page,Phone,0.6",
    'u1,brand new,"NULL",N/A,"TV, ""smart""",1.5e1',
    ",,,,,",
    "u2,view,search, page,phone,-0.7",
    "u2,search,view,page,Phone,12s",
    "u2,search,view,page,Phone,1d",
    "u2,search,view,page,Phone,.5",
    'u2,"search"x,view,page,Phone,1',
    'u2,sea"rch,view,page,Phone,1',
    "u2,search,view,page,Phone,1,",
    "u2,search",
    "",
]


def _make_user(rng: random.Random, user_id: str) -> dict:
    return {
        "id": user_id,
        "date_account_created": rng.choice(DATES),
        "timestamp_first_active": rng.choice(TIMESTAMPS),
        "date_first_booking": rng.choice([None, *DATES]),
        "age": rng.choice(AGES),
        "signup_flow": rng.choice([None, 0, 3, 25]),
        "country_destination": rng.choice(DESTINATIONS),
        **{name: rng.choice(TEXTS) for name in TEXT_ATTRIBUTES},
        "signup_app": "web",
    }


def _make_event(rng: random.Random) -> tuple:
    user_id = (
        "crawler"
        if rng.random() < 1 / 3
        else rng.choice([None, None, "stranger", *TRAIN_IDS[:40], *TEST_IDS[:9]])
    )
    rare_value = f"rare {rng.randrange(9)}" if user_id == "crawler" else "type_click"
    action, detail = (
        rng.choice([*EVENT_VALUES, "search", "search", rare_value]) for _ in range(2)
    )
    return (
        user_id,
        action,
        rng.choice([None, "click", "view"]),
        detail,
        rng.choice(EVENT_VALUES),
        rng.choice(SECONDS),
    )


def _make_delivery(
    rng: random.Random, header: list[str], lines: list[str]
) -> list[tuple]:
    """Build four files plus some redelivered lines. Two files share an export time and one has an invalid header."""
    rows = []
    for name, month in [("b.csv", 3), ("a.csv", 4), ("B.csv", 4), ("late.csv", 2)]:
        file_lines = [
            ",".join(header[::-1] if name == "late.csv" else header),
            *rng.sample(lines * 6, len(lines) * 6),
        ]
        rows += [
            (name, line_no, datetime(2024, month, 1), text)
            for line_no, text in enumerate(file_lines, 1)
        ]
    return rows + rows[:5] + rows[100:200]


def _make_score(rng: random.Random, user_id: str, model: str) -> tuple:
    fold = rng.choice([None, 0, 1, 2])
    label = rng.choice([None, -1, 0, 0, 1, 2, 4, 9])
    scores = [rng.choice([0.0, 0.0, 0.25, 0.5, 1e-7, -0.5]) for _ in range(7)]
    return (
        (user_id, model, fold, label, scores)
        if user_id in TRAIN_IDS
        else (user_id, model, None, None, scores)
    )


def build() -> dict[str, list]:
    rng = random.Random(7)
    scored_ids = dict.fromkeys([*TRAIN_IDS, *TEST_IDS, "stranger"])
    list_lengths = [0, 1, 3, 5, 6, 40] * 3
    return {
        "train_users": [_make_user(rng, uid) for uid in TRAIN_IDS],
        "test_users": [
            _make_user(rng, uid) | {"signup_app": rng.choice(["web", "unseen"])}
            for uid in TEST_IDS
        ],
        "sessions": [_make_event(rng) for _ in range(900)],
        "user_csv_lines": _make_delivery(rng, TRAIN_USERS.names, USER_LINES),
        "session_csv_lines": _make_delivery(rng, SESSIONS.names, SESSION_LINES),
        "class_scores": [
            _make_score(rng, uid, model)
            for uid in scored_ids
            for model in MODELS
            if rng.random() < 0.9
        ],
        "class_names": [
            (5, "US"),
            (0, "nobooking"),
            (1, "US"),
            (2, "NA"),
            (4, ""),
            (6, ' say "Ünï", ok'),
        ],
        "judged_lists": [
            (
                i,
                rng.choices(range(i % 5 + 1), k=n),
                rng.choices([-1.0, 0.0, 0.5], k=n),
                rng.choice([None, "u1"]),
            )
            for i, n in enumerate(list_lengths)
        ],
        "countries": [
            (40, "US", "LATER"),
            (7, "us", "USA"),
            (12, "NA", "NAM"),
            (90, "üNÏ", "UNI"),
            (3, "FR", "FRA"),
        ],
    }


def write(folder: Path, max_rows: int | None = None) -> str:
    for name, rows in build().items():
        schema = to_arrow_schema(TABLES[name])
        if name == "judged_lists":
            schema = schema.append(pa.field("user_id", pa.string()))
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records[:max_rows], schema), folder / f"{name}.parquet"
        )
    return str(folder)
