"""Deterministic hash-based splits. Assignment depends only on a row's key, so any engine can reproduce it."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOLDOUT_PERCENT = 30
VALIDATION_PERCENT = 10


def portable_hash(key: Column | str, salt: str) -> Column:
    """Return the first eight hex digits of the MD5 of `salt:key` as a bigint."""
    return F.conv(F.md5(F.concat(F.lit(f"{salt}:"), key)).substr(1, 8), 16, 10).cast(
        "bigint"
    )


def in_split(key: Column | str, salt: str, percent: int) -> Column:
    """Return true for about `percent`% of keys. Splits with different salts are independent."""
    return portable_hash(key, salt) % 100 < percent


def in_holdout(key: Column | str = "id") -> Column:
    """Return true for users in the holdout set used for model evaluation."""
    return in_split(key, "holdout", HOLDOUT_PERCENT)


def in_validation_sample(key: Column | str = "id") -> Column:
    """Return true for users in the sample used for feature selection, model comparison and tuning."""
    return in_split(key, "validate", VALIDATION_PERCENT)
