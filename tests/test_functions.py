import csv
import io
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from destirank.functions.csv_fields import split_fields
from destirank.functions.dates import date_parts, compact_timestamp_parts
from destirank.functions.numbers import truncated_sum
from destirank.functions.ranking import dcg, ideal_dcg, top_label, top_labels
from destirank.functions.sampling import portable_hash
from destirank.runtime.bounded import create_small_table

CORRECT_SCORES = [[0.2, 0.6, 0.2], [0.8, 0.1, 0.1], [0.1, 0.0, 0.9]]
ONE_RANKED_LAST_SCORES = [[0.5, 0.1, 0.4], *CORRECT_SCORES[1:]]


def test_graded_dcg_matches_known_values(spark):
    df = create_small_table(
        spark,
        [([3, 2, 0], [0.1, 0.9, 0.5])],
        "relevance array<int>, scores array<double>",
    )
    assert df.select(
        dcg("relevance", "scores"), ideal_dcg("relevance")
    ).first() == pytest.approx((6.5, 8.892789))


def test_ties_break_by_lowest_class_index_ignoring_sign_of_zero(spark):
    scores_df = create_small_table(
        spark, [([-1.0, -0.0, 0.0, -0.0],)], "scores array<double>"
    )
    assert tuple(
        scores_df.select(top_label("scores"), top_labels("scores")).first()
    ) == (1, [1, 2, 3, 0])


def test_portable_hash_matches_known_value(spark):
    assert (
        spark.range(1).select(portable_hash(F.lit("u1"), "holdout")).first()[0]
        == 4207841826
    )


def test_date_parts_accept_native_dates_and_timestamps(spark):
    df = create_small_table(
        spark,
        [(date(2021, 3, 4), datetime(2022, 1, 2, 23, 59))],
        "day date, moment timestamp_ntz",
    )
    parts = df.select(
        *date_parts("day"), *date_parts("moment"), *compact_timestamp_parts("moment")
    ).first()
    assert tuple(parts) == (2021, 3, 4, 2022, 1, 2, "2022", "01", "02")


def test_truncated_sum_is_exact_before_truncation(spark):
    rng = random.Random(0)
    groups = [
        [10.75, 5.875],
        [0.1] * 10,
        [-0.1] * 10,
        [5.0, -0.25],
        [-5.0, 0.25],
        [0.9999996],
        [4e15, 4e15, 0.5, 0.5],
    ]
    groups += [[round(rng.uniform(-3, 3), 2) for _ in range(30)] for _ in range(200)]
    rows = [
        (key, value)
        for key, values in enumerate(groups)
        for value in [*values, None, float("nan")]
    ]
    actual = dict(
        create_small_table(spark, rows, "key int, x double")
        .groupBy("key")
        .agg(truncated_sum("x"))
        .collect()
    )
    assert actual == {
        key: int(sum(round(Decimal(str(x)), 6) for x in values))
        for key, values in enumerate(groups)
    }


def test_split_fields_round_trips_csv_writer_output(spark):
    rng, rows = random.Random(0), []
    for _ in range(500):
        fields = [
            "".join(rng.choices('ab ,"\\é\U0001f30d', k=rng.randrange(5)))
            for _ in range(rng.randrange(2, 6))
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer,
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
            lineterminator="",
        ).writerow(fields)
        rows.append((buffer.getvalue(), fields))
    lines_df = create_small_table(spark, rows, "line string, fields array<string>")
    assert (
        lines_df.filter(
            ~split_fields(F.col("line")).eqNullSafe(F.col("fields"))
        ).collect()
        == []
    )


def test_split_fields_returns_null_for_malformed_quoting(spark):
    lines_df = create_small_table(
        spark,
        [(line,) for line in ['"', 'a,"b', 'a,b"', '"a"b,c', ' "a",b', '"a""']],
        "line string",
    )
    assert lines_df.filter(split_fields(F.col("line")).isNotNull()).collect() == []
