"""Small test corpora. All texts, names, numbers and keys in them are synthetic."""

import os
import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = """
result document numbers word bits holder shared masked removed score ids fingerprint spans kept n_words label hash
place line lang_pred _features _raw _calibrated _0 pool start
""".split()


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def generate_prose(
    seed: int, n_words: int, syllables: str = "th er an on re ed in ha ou ly"
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4)))
        + rng.choice([""] * 8 + [",", "."])
        for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "12 345 !!",
    "It's J̌ ΑΣ İstanbul STRAẞE Ünï, don't <|endoftext|>x <|ENDOFTEXT|> a b\x1cc\x85d \x00 é ́ 🙂🙂",
    "日本語の文章には空白がありません。" * 40,
    "a" * 3_000,
    "ha " * 2_000,
    "first line\r\nsecond line\n\n\nfirst line\r\nsecond line",
]

# Includes a very long text, a duplicate row, a duplicate id with different texts, and null ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, generate_prose(20, 40_000)),
    (21, generate_prose(21, 60)),
    (21, generate_prose(21, 60)),
    (22, generate_prose(22, 60)),
    (22, generate_prose(23, 60)),
    (None, generate_prose(24, 60)),
    (None, generate_prose(21, 60)),
    (None, None),
]


def documents(
    spark: SparkSession, rows: list[tuple], clashing: bool = False
) -> DataFrame:
    """Create a (doc_id, text) DataFrame in three partitions. `clashing` adds columns with conflicting names."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
    }
    docs = spark.createDataFrame(pa.table(columns)).repartition(3)
    return (
        docs.withColumns(dict.fromkeys([*CONFLICTING_COLUMNS, "a.b"], F.lit("extra")))
        if clashing
        else docs
    )


def labels(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    ids, values = (
        pa.array([row[index] for row in rows], pa.int64()) for index in (0, 1)
    )
    return spark.createDataFrame(pa.table({"doc_id": ids, "label": values}))


def assert_extra_columns_preserved(rows: list, *overwritten: str) -> None:
    assert all(
        row[name] == "extra"
        for row in rows
        for name in [*CONFLICTING_COLUMNS, "a.b"]
        if name not in overwritten
    )


def to_sorted_tuples(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
