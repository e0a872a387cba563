"""Feature preprocessing: convert raw users and events into standardised feature vectors.

Users are first *encoded* as sparse vectors of (position, amount), since most of their features are zero.
The sparse form is what gets stored and aggregated. Centring makes a vector dense, so *scaling* is deferred until
the rows and positions that a model needs are known.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from destirank.functions.columns import array_literal
from destirank.functions.numbers import combine_and_truncate
from destirank.functions.sampling import in_validation_sample
from destirank.operators.aggregates import unpivot_values
from destirank.operators.encoding import replace_with_codes
from destirank.operators.event_chunks import count_per_id
from destirank.operators.events import fill_event_nulls, compute_value_totals
from destirank.operators.pivot import WideLayout
from destirank.operators.users import (
    union_cohorts,
    get_categorical_columns,
    clean_users,
    get_numeric_columns,
)
from destirank.runtime.arrays import chunks, flatten_lists, to_lists
from destirank.runtime.bounded import (
    collect_bounded,
    collect_model_rows,
    create_lookup_table,
    create_small_table,
)
from destirank.runtime.scratch import materialize
from destirank.runtime.session import run_concurrently
from destirank.schema import (
    ACCOUNT_DATE_PARTS,
    DESTINATION,
    EVENT_COUNT,
    SECONDS,
    TOTAL,
)
from destirank.sources.tables import write_table

_DENSE_VALUES = 2**19
_CATALOGUE_SCHEMA = (
    "position int, name string, column_name string, value string, from_events boolean, "
    "mean double, divisor double, constant boolean"
)


class Feature(NamedTuple):
    """A numeric column if `value` is None; otherwise a one-hot indicator or an event count for that value."""

    column_name: str
    value: str | None
    from_events: bool
    mean: float = 0.0
    divisor: float = 1.0
    constant: bool = True

    @property
    def name(self) -> str:
        return (
            self.column_name
            if self.value is None
            else f"{self.column_name}={self.value}"
        )


def _to_dense_matrix(
    positions: pa.Array, amounts: pa.Array, position_to_column: np.ndarray
) -> np.ndarray:
    """Convert sparse rows to a dense matrix. Positions mapped to -1 in `position_to_column` are dropped."""
    rows = np.repeat(np.arange(len(positions)), positions.value_lengths())
    columns = position_to_column[flatten_lists(positions)]
    mask = columns >= 0
    matrix = np.zeros((len(positions), position_to_column.max() + 1))
    matrix[rows[mask], columns[mask]] = flatten_lists(amounts)[mask]
    return matrix


@dataclass(frozen=True)
class Preprocessor:
    """Fitted preprocessing state: the features in matrix order and the destinations in label order."""

    features: tuple[Feature, ...]
    labels: tuple[str, ...]

    def catalogue(
        self, spark: SparkSession, positions: Sequence[int] | None = None
    ) -> DataFrame:
        """Return one row per feature with its source, mean and divisor."""
        positions = range(len(self.features)) if positions is None else positions
        return create_small_table(
            spark,
            [(pos, self.features[pos].name, *self.features[pos]) for pos in positions],
            _CATALOGUE_SCHEMA,
        )

    def class_names(self, spark: SparkSession) -> DataFrame:
        return create_small_table(
            spark, enumerate(self.labels), "class_code int, country string"
        )

    def country_of(self, code_col: str) -> Column:
        """Decode the class code in `code_col` to its destination country."""
        return F.get(array_literal(self.labels, "string"), F.col(code_col)).alias(
            "country"
        )

    def _vocabularies(self, from_events: bool) -> dict[str, tuple[int, list[str]]]:
        """Map each categorical column to its start position and its values, which occupy consecutive positions."""
        vocabularies = {}
        for position, feature in enumerate(self.features):
            if feature.from_events == from_events and feature.value is not None:
                vocabularies.setdefault(feature.column_name, (position, []))[1].append(
                    feature.value
                )
        return vocabularies

    def _numbers(self, from_events: bool) -> dict[str, int]:
        """Map each numeric column to its feature position."""
        features = enumerate(self.features)
        return {
            feat.column_name: pos
            for pos, feat in features
            if feat.from_events == from_events and feat.value is None
        }

    def encode_events(self, sessions: DataFrame) -> DataFrame:
        """Encode events as (id, event_positions, event_amounts). Out-of-vocabulary values count only in the totals.

        Values are mapped to their positions before aggregation, so the id is the only string that is shuffled.
        """
        events = fill_event_nulls(sessions.filter(F.col("user_id").isNotNull()))
        total_positions = self._numbers(from_events=True)
        vocabularies = self._vocabularies(from_events=True)
        for family, (offset, values) in vocabularies.items():
            lookup = create_lookup_table(
                events.sparkSession,
                enumerate(values, offset),
                f"{family}_at int, {family} string",
            )
            events = events.join(lookup, family, "left")

        events = events.withColumn(f"{TOTAL}_at", F.lit(total_positions[EVENT_COUNT]))
        counts = count_per_id(
            events, [f"{family}_at" for family in (TOTAL, *vocabularies)]
        )
        amounts = F.array_append(
            "amounts", combine_and_truncate(F.col("whole"), F.col("millionths"))
        )
        return counts.select(
            "id",
            F.array_append("values", total_positions[SECONDS]).alias("event_positions"),
            amounts.cast("array<double>").alias("event_amounts"),
        )

    def encode_counts(self, counts: DataFrame) -> DataFrame:
        """Like `encode_events`, but for events pre-aggregated as (id, family, value, amount)."""
        lookup_rows = [
            (TOTAL, name, pos) if value is None else (name, value, pos)
            for pos, (name, value, from_events, *_) in enumerate(self.features)
            if from_events
        ]
        lookup = create_lookup_table(
            counts.sparkSession,
            lookup_rows,
            "family string, value string, position int",
        )
        entries = F.collect_list(
            F.struct("position", F.col("amount").cast("double").alias("amount"))
        ).alias("entries")
        per_id = counts.join(lookup, ["family", "value"]).groupBy("id").agg(entries)
        return per_id.select("id", "entries.position", "entries.amount").toDF(
            "id", "event_positions", "event_amounts"
        )

    def encode(self, users: DataFrame, encoded_events: DataFrame) -> DataFrame:
        """Encode raw users with a `cohort` column as (cohort, id, label, account_year, positions, amounts).

        Unseen categories set no indicator. The label is null if the destination is missing.
        """
        cleaned = clean_users(users)
        numeric_positions = self._numbers(from_events=False)
        vocabularies = self._vocabularies(from_events=False)
        codes = [
            (name, value, pos)
            for name, (offset, values) in vocabularies.items()
            for pos, value in enumerate(values, offset)
        ]
        codes += [
            (DESTINATION, country, label) for label, country in enumerate(self.labels)
        ]
        is_labelled = DESTINATION in cleaned.columns
        lookup = create_small_table(
            users.sparkSession, codes, "column_name string, value string, code int"
        )
        profiles = replace_with_codes(
            cleaned, [*vocabularies, *[DESTINATION] * is_labelled], lookup
        ).select(
            "cohort",
            "id",
            (F.col(DESTINATION) if is_labelled else F.lit(None))
            .cast("int")
            .alias("label"),
            "account_year",
            F.array(*map(F.zeroifnull, numeric_positions))
            .cast("array<double>")
            .alias("numbers"),
            F.array(*vocabularies).cast("array<int>").alias("indicators"),
        )
        indicators = F.array_compact("indicators")
        positions = (
            array_literal(numeric_positions.values(), "int"),
            indicators,
            F.coalesce("event_positions", F.array()),
        )
        amounts = (
            "numbers",
            F.array_repeat(F.lit(1.0), F.size(indicators)),
            F.coalesce("event_amounts", F.array()),
        )
        return profiles.join(encoded_events, "id", "left").select(
            *profiles.columns[:4],
            F.concat(*positions).alias("positions"),
            F.concat(*amounts).alias("amounts"),
        )

    def scale(
        self, encoded: DataFrame, positions: Sequence[int] | None = None
    ) -> DataFrame:
        """Replace the sparse columns with `features`, the standardised values at `positions` (default: all)."""
        selected = range(len(self.features)) if positions is None else positions
        means = np.array([self.features[pos].mean for pos in selected])
        divisors = np.array([self.features[pos].divisor for pos in selected])
        position_to_column = np.full(len(self.features), -1)
        position_to_column[list(selected)] = np.arange(len(selected))

        @F.arrow_udf("array<double>")
        def standardize(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for indices, amounts in batches:
                for chunk in chunks(len(indices), _DENSE_VALUES // len(means)):
                    yield to_lists(
                        (
                            _to_dense_matrix(
                                indices[chunk], amounts[chunk], position_to_column
                            )
                            - means
                        )
                        / divisors
                    )

        return encoded.withColumn("features", standardize("positions", "amounts")).drop(
            "positions", "amounts"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        write_table(self.catalogue(spark).coalesce(1), f"{path}/features")
        write_table(self.class_names(spark).coalesce(1), f"{path}/labels")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        catalogue = sorted(
            spark.read.schema(_CATALOGUE_SCHEMA).parquet(f"{path}/features").collect()
        )
        labels = sorted(spark.read.parquet(f"{path}/labels").collect())
        features = tuple(
            Feature(*(row[field] for field in Feature._fields)) for row in catalogue
        )
        return cls(features, tuple(row.country for row in labels))


def _event_features(sessions: DataFrame) -> tuple[Feature, ...]:
    return tuple(
        Feature(value, None, True) if family == TOTAL else Feature(family, value, True)
        for _, family, value in WideLayout.of(compute_value_totals(sessions))
        .with_totals()
        .columns
    )


@dataclass(frozen=True)
class EventFeatureCounts:
    """Event features and their materialised per-id amounts. Independent of users, so preprocessors can share them."""

    features: tuple[Feature, ...]
    per_id: DataFrame

    @classmethod
    def of(cls, sessions: DataFrame) -> Self:
        features = _event_features(sessions)
        return cls(
            features, materialize(Preprocessor(features, ()).encode_events(sessions))
        )

    def encoded_for(self, preprocessor: Preprocessor) -> DataFrame:
        """Offset positions to match `preprocessor.encode_events`. Its features must end with these event features."""
        offset = len(preprocessor.features) - len(self.features)
        return self.per_id.withColumn(
            "event_positions", F.transform("event_positions", lambda pos: pos + offset)
        )


def _fit_vocabularies(
    train: DataFrame, sessions: DataFrame | EventFeatureCounts
) -> Preprocessor:
    """Fit profile vocabularies on the training users only, and event vocabularies on the full event log."""
    cleaned = clean_users(train)
    distinct_values = (
        unpivot_values(cleaned, [*get_categorical_columns(cleaned), DESTINATION])
        .dropna()
        .distinct()
    )
    categories, event_features = run_concurrently(
        train.sparkSession,
        lambda: sorted(collect_model_rows(distinct_values, "distinct profile values")),
        lambda: (
            sessions.features
            if isinstance(sessions, EventFeatureCounts)
            else _event_features(sessions)
        ),
    )
    features = (
        *(
            Feature(name, None, False)
            for name in [*get_numeric_columns(cleaned), *ACCOUNT_DATE_PARTS]
        ),
        *(
            Feature(name, value, False)
            for name, value in categories
            if name != DESTINATION
        ),
        *event_features,
    )
    return Preprocessor(
        features, tuple(value for name, value in categories if name == DESTINATION)
    )


def _fit_scaling(preprocessor: Preprocessor, encoded_train: DataFrame) -> Preprocessor:
    """Compute each feature's mean and standard deviation from the sparse entries, correcting for implicit zeros."""
    entries = encoded_train.select(
        F.inline(F.arrays_zip("positions", "amounts")).alias("position", "amount")
    )
    stats_df = entries.groupBy("position").agg(
        F.count("*").alias("listed"),
        F.avg("amount"),
        F.var_pop("amount"),
        F.min("amount"),
        F.max("amount"),
    )
    stats = collect_bounded(stats_df, len(preprocessor.features), "feature positions")
    # Numeric profile columns have an entry for every user, so the maximum count is the number of users.
    num_users = max((row.listed for row in stats), default=0)
    features = list(preprocessor.features)
    for position, num_entries, mean, variance, min_value, max_value in stats:
        density = num_entries / num_users
        if min_value == max_value and (num_entries == num_users or min_value == 0):
            features[position] = features[position]._replace(mean=min_value)
        else:
            stddev = (
                density * variance
                + density * (num_users - num_entries) / num_users * mean**2
            ) ** 0.5
            features[position] = features[position]._replace(
                mean=density * mean, divisor=stddev, constant=False
            )
    return replace(preprocessor, features=tuple(features))


@dataclass(frozen=True)
class FeatureMatrix:
    """A fitted preprocessor and the materialised, encoded users that it was fitted for."""

    preparation: Preprocessor
    encoded: DataFrame

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        sessions: DataFrame | EventFeatureCounts,
        test: DataFrame | None = None,
    ) -> Self:
        encoder = _fit_vocabularies(train, sessions)
        users = union_cohorts(train, train.limit(0) if test is None else test)
        is_aggregated = isinstance(sessions, EventFeatureCounts)
        events = (
            sessions.encoded_for(encoder)
            if is_aggregated
            else encoder.encode_events(sessions)
        )
        encoded = materialize(encoder.encode(users, events))
        return cls(
            _fit_scaling(encoder, encoded.filter(F.col("cohort") == "train")), encoded
        )

    @property
    def width(self) -> int:
        return len(self.preparation.features)

    def rows(self, positions: Sequence[int] | None = None) -> DataFrame:
        """Return (cohort, id, label, account_year, features) for all users."""
        return self.preparation.scale(self.encoded, positions)

    def validation_sample(self, positions: Sequence[int] | None = None) -> DataFrame:
        """Return the sample of training rows used for feature selection and hyperparameter tuning."""
        sample = self.encoded.filter(
            (F.col("cohort") == "train") & in_validation_sample()
        )
        return self.preparation.scale(sample, positions)
