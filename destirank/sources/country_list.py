"""Read and write the country code list as a JSON array of records with `alpha-2` and `alpha-3` keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from destirank.runtime import files
from destirank.runtime.bounded import collect_model_rows

_RECORDS = "array<struct<`alpha-2`: string, `alpha-3`: string, entry_no: bigint>>"


def read_country_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the list as (entry_no, alpha_2, alpha_3). `entry_no` defaults to the zero-based array index.

    Extra keys are ignored. No string is treated as a missing value, because `NA` is a valid country code.
    """
    records = F.from_json("value", _RECORDS, {"mode": "FAILFAST"})
    entries_df = spark.read.text(path, wholetext=True).select(
        F.posexplode(records).alias("place", "record")
    )
    return entries_df.select(
        F.coalesce("record.entry_no", "place").alias("entry_no"),
        F.col("record.alpha-2").alias("alpha_2"),
        F.col("record.alpha-3").alias("alpha_3"),
    )


def write_country_list(countries_df: DataFrame, path: str) -> None:
    """Write the `countries` table as a single JSON array sorted by `entry_no`."""
    renamed_df = countries_df.withColumnsRenamed(
        {"alpha_2": "alpha-2", "alpha_3": "alpha-3"}
    )
    rows = sorted(
        collect_model_rows(renamed_df, "country codes"), key=lambda row: row.entry_no
    )
    files.write_json(countries_df.sparkSession, path, [row.asDict() for row in rows])
