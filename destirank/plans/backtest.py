"""Time-based backtesting of how well models generalize to newer accounts, which a random holdout cannot measure."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from destirank.functions.columns import array_literal
from destirank.functions.dates import date_parts
from destirank.functions.ranking import ndcg_at_rank
from destirank.ml.base import Classifier
from destirank.ml.preparation import EventFeatureCounts, FeatureMatrix
from destirank.ml.spark_ml import LogisticClassifier
from destirank.plans.prediction import rank
from destirank.runtime.bounded import collect_model_rows, create_small_table
from destirank.runtime.session import map_concurrently
from destirank.schema import DESTINATION
from destirank.sources.tables import Inputs

_SCORES_SCHEMA = "account_year int, n_fitted bigint, n_users bigint, n_features int, ndcg double, baseline_ndcg double"


def backtest_by_year(inputs: Inputs, classifier: Classifier | None = None) -> DataFrame:
    """Compute NDCG@5 for each signup year after the first, fitting the features and model on prior years only.

    `baseline_ndcg` scores a ranking by destination frequency in prior years. Users with no signup year are excluded.
    """
    event_counts = EventFeatureCounts.of(inputs["sessions"])
    signup_year = date_parts("date_account_created")[0]
    dated_users = inputs["train_users"].filter(signup_year.isNotNull())
    yearly_counts = collect_model_rows(
        dated_users.groupBy(signup_year.alias("year"), DESTINATION).count(),
        "pairs of year and destination",
    )

    def evaluate_year(year: int) -> tuple:
        train_counts = sum(
            (
                Counter({country: n})
                for row_year, country, n in yearly_counts
                if row_year < year
            ),
            Counter(),
        )
        n_users = sum(n for row_year, _, n in yearly_counts if row_year == year)
        test_users = dated_users.filter(signup_year == year)
        matrix = FeatureMatrix.fit(
            dated_users.filter(signup_year < year), event_counts, test_users
        )
        model = (classifier or LogisticClassifier()).fit(matrix.rows())
        ranked = rank(
            model, matrix.rows().filter(F.col("cohort") == "test"), matrix.preparation
        )
        baseline_ranking = array_literal(
            sorted(train_counts, key=lambda country: (-train_counts[country], country)),
            "string",
        )
        outcomes = test_users.select("id", F.col(DESTINATION).alias("country")).join(
            ranked, ["id", "country"], "left"
        )
        ranks = F.zeroifnull("rank"), F.array_position(
            baseline_ranking, F.col("country")
        )
        return (
            year,
            train_counts.total(),
            n_users,
            matrix.width,
            *outcomes.select(*[F.avg(ndcg_at_rank(r)) for r in ranks]).first(),
        )

    test_years = sorted({row.year for row in yearly_counts})[1:]
    return create_small_table(
        inputs.spark,
        map_concurrently(inputs.spark, evaluate_year, test_years),
        _SCORES_SCHEMA,
    )
