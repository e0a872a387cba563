"""Command-line interface with one subcommand per job, each taking input and output paths."""

import argparse
import logging
from collections.abc import Callable, Collection, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from destirank.ml.base import Classifier
from destirank.ml.catalog import (
    CLASSIFIERS,
    GRIDS,
    production_classifiers,
    tuned_classifier,
)
from destirank.operators.events import compute_value_totals
from destirank.operators.users import union_cohorts
from destirank.plans import (
    backtest,
    deliveries,
    event_log,
    features,
    model_search,
    model_tables,
    prediction,
    profile,
    reports,
    scoring,
)
from destirank.runtime.scratch import materialize
from destirank.runtime.session import build_session
from destirank.schema import TABLES
from destirank.sources.country_list import read_country_list
from destirank.sources.deliveries import SESSION_FILE_LAYOUT, USER_FILE_LAYOUT
from destirank.sources.tables import (
    Inputs,
    MissingInputError,
    get_or_create_table,
    write_table,
)
from destirank.streaming import events, monitor, rankings, users
from destirank.streaming.job import StreamJob, read_parquet_stream

Options = argparse.Namespace

# Jobs that only require inputs and an output path.
_SIMPLE_JOBS: dict[str, tuple[Callable[[Inputs, str], DataFrame], str]] = {
    "profile": (profile.profile_inputs, "chart tables of gaps, values and ages"),
    "explore-log": (
        event_log.analyze_event_log,
        "gaps, totals, frequent values and wide tables of the event log",
    ),
    "session-features": (
        event_log.build_session_features,
        "one wide row of event counts per user",
    ),
    "spread-families": (
        event_log.pivot_event_families,
        "one wide table per event family",
    ),
    "features": (
        features.write_features,
        "the scaled feature matrix and its fitted preparation",
    ),
    "select-features": (
        features.write_selected_features,
        "the matrix narrowed to the selected features",
    ),
    "compare-models": (
        model_search.compare_families,
        "ten-fold accuracy of six untuned classifiers",
    ),
    "tune-and-predict": (
        model_search.tune_and_predict,
        "search the three grids, then predict with the winners",
    ),
    "blend": (
        prediction.blend_stored_models,
        "one ranking from the weighted scores of the stored models",
    ),
    "network-table": (
        model_tables.write_network,
        "the fitted neural network as a table of weights",
    ),
    "trees-table": (
        model_tables.write_boosted_trees,
        "boosted trees, fitted in sequence, as a table of nodes",
    ),
}


def _build_classifier(inputs: Inputs, options: Options, name: str) -> Classifier:
    path = dict(options.settings).get(name)
    return tuned_classifier(inputs.spark, name, path) if path else CLASSIFIERS[name]()


def _predict(inputs: Inputs, options: Options) -> None:
    names = options.model or [
        classifier.name for classifier in production_classifiers()
    ]
    prediction.predict_destinations(
        inputs,
        options.output,
        [_build_classifier(inputs, options, name) for name in names],
    )


def _backtest(inputs: Inputs, options: Options) -> None:
    scores = backtest.backtest_by_year(
        inputs, _build_classifier(inputs, options, options.model)
    )
    write_table(scores, f"{options.output}/backtest")


def _tune(inputs: Inputs, options: Options) -> None:
    model_search.tune(
        inputs,
        options.output,
        CLASSIFIERS[options.model](),
        select_features=not options.all_features,
    )


def _compare_features(inputs: Inputs, options: Options) -> None:
    write_table(
        model_search.compare_feature_sets(inputs), f"{options.output}/feature_sets"
    )


def _train(inputs: Inputs, options: Options) -> None:
    scoring.train_scorer(
        inputs, options.output, _build_classifier(inputs, options, options.model)
    )


def _score(inputs: Inputs, options: Options) -> None:
    scoring.score_delivered_users(inputs, options.scorer, options.output)


def _report(inputs: Inputs, options: Options) -> None:
    predictions_path = options.predictions or f"{options.output}/predictions"
    if not options.predictions:
        if options.model not in CLASSIFIERS:
            raise MissingInputError(
                f"Without --predictions, the model must be one of {', '.join(CLASSIFIERS)}."
            )
        reports.write_forecast(
            inputs, predictions_path, _build_classifier(inputs, options, options.model)
        )
    report = reports.write_report(
        inputs, predictions_path, options.model, options.country_list, options.output
    )
    reports.write_map_frames(report, options.output)


def _load(inputs: Inputs, options: Options) -> None:
    table, layout = (
        ("user_csv_lines", USER_FILE_LAYOUT)
        if options.kind == "users"
        else ("session_csv_lines", SESSION_FILE_LAYOUT)
    )
    deliveries.load_files(inputs[table], layout, options.output)


def _merge(inputs: Inputs, options: Options) -> None:
    if options.kind == "users":
        target = deliveries.UserTable(inputs.spark, options.output)
        seed = "train_users"
        source = "user_csv_lines"
    else:
        target = deliveries.EventCountTable(inputs.spark, options.output)
        seed = "sessions"
        source = "session_csv_lines"
    if not target.store.versions():
        target.seed(inputs[seed])
    target.merge(inputs[source])


def _build_stream_job(inputs: Inputs, options: Options) -> tuple[StreamJob, list[str]]:
    """Return the selected streaming job and the names of its streaming inputs."""
    spark, path = inputs.spark, options.output
    match options.job:
        case "event-files":
            return events.SessionFileLoader(spark, path), ["session_csv_lines"]
        case "event-counts":
            return events.EventCounter(spark, path), ["sessions"]
        case "frequent-values":
            return events.FrequentValueTracker(spark, path), ["sessions"]
        case "new-values":
            vocabulary = get_or_create_table(
                spark,
                f"{path}/vocabulary",
                lambda: compute_value_totals(inputs["sessions"]),
            )
            return events.NewValueWatcher(spark, path, vocabulary), [
                "session_csv_lines"
            ]
        case "first-activity":
            return users.FirstActivityCounter(spark, path), [
                "train_users",
                "test_users",
            ]
        case "destinations":
            countries = (
                read_country_list(spark, options.country_list)
                if options.country_list
                else inputs["countries"]
            )
            return users.DestinationReporter(spark, path, countries).seed(
                inputs["train_users"]
            ), ["user_csv_lines"]
        case "monitor":
            return monitor.RankingMonitor(spark, path, inputs["class_names"]), [
                "class_scores",
                "train_users",
            ]
    if not options.scorer:
        raise MissingInputError("Scoring arrivals needs --scorer.")
    scorer = scoring.Scorer.load(spark, options.scorer)
    if options.job == "rerank":
        accounts = union_cohorts(inputs["train_users"], inputs["test_users"])
        return rankings.Reranker(spark, path, scorer, accounts).seed(
            inputs["sessions"]
        ), ["session_csv_lines"]
    encoded_events = materialize(scorer.preparation.encode_events(inputs["sessions"]))
    return users.NewUserScorer(spark, path, scorer, encoded_events), ["test_users"]


def _stream(inputs: Inputs, options: Options) -> None:
    job, names = _build_stream_job(inputs, options)
    streams = [
        read_parquet_stream(
            inputs.spark, inputs.location(name), TABLES[name], options.max_files
        )
        for name in names
    ]
    job.start(*streams, interval=options.interval).awaitTermination()


def _named_path_option_kwargs(names: Collection[str]) -> dict[str, object]:
    """Return the `add_argument` kwargs for a repeatable NAME=PATH option."""

    def parse(text: str) -> tuple[str, str]:
        name, _, path = text.partition("=")
        if name not in names or not path:
            raise argparse.ArgumentTypeError(
                f"expected NAME=PATH, with NAME one of {', '.join(names)}"
            )
        return name, path

    return {"action": "append", "default": [], "type": parse, "metavar": "NAME=PATH"}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="destirank", description="Predict, rank and report first destinations."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Inputs, Options], object], summary: str
    ) -> Callable:
        sub = subparsers.add_parser(name, help=summary, description=summary)
        sub.add_argument("--data", help="folder that holds each input as NAME.parquet")
        sub.add_argument(
            "--input",
            help="where one input is instead, as Parquet or CSV",
            **_named_path_option_kwargs(TABLES),
        )
        if handler in (_predict, _backtest, _train, _report):
            sub.add_argument(
                "--settings",
                help="a model's best.json from tune",
                **_named_path_option_kwargs(CLASSIFIERS),
            )
        sub.add_argument("--output", required=True, help="folder for the job's outputs")
        sub.set_defaults(run=handler)
        return sub.add_argument

    for name, (job, summary) in _SIMPLE_JOBS.items():
        add_command(
            name, lambda inputs, options, job=job: job(inputs, options.output), summary
        )
    add_command(
        "compare-features",
        _compare_features,
        "holdout NDCG@5 with and without event features",
    )

    add_arg = add_command(
        "tune", _tune, "grid search for one classifier on the validation sample"
    )
    add_arg("--model", required=True, choices=GRIDS)
    add_arg("--all-features", action="store_true", help="skip feature selection")

    add_arg = add_command(
        "predict", _predict, "the whole prediction run; resumes if it was stopped"
    )
    add_arg(
        "--model",
        action="append",
        choices=CLASSIFIERS,
        help="repeatable; by default the six usual ones",
    )

    add_arg = add_command(
        "backtest",
        _backtest,
        "NDCG@5 of each signup year, predicted from the earlier ones",
    )
    add_arg("--model", default="logistic", choices=CLASSIFIERS)

    add_arg = add_command("train", _train, "fit and save the preparation and one model")
    add_arg("--model", default="logistic", choices=CLASSIFIERS)

    add_arg = add_command(
        "score",
        _score,
        "rank destinations for newly delivered users with a saved model",
    )
    add_arg("--scorer", required=True, help="the output of the train command")

    add_arg = add_command(
        "report",
        _report,
        "actual plus predicted destinations per year and country, with map frames",
    )
    add_arg(
        "--country-list",
        required=True,
        help="JSON array with the keys alpha-2 and alpha-3",
    )
    add_arg(
        "--predictions",
        help="the predictions folder of an earlier run; without it the model is fitted first",
    )
    add_arg("--model", default="boosting", help="whose predictions to count")

    add_arg = add_command(
        "load", _load, "type delivered CSV files and set bad lines aside"
    )
    add_arg("kind", choices=["users", "sessions"])

    add_arg = add_command(
        "merge",
        _merge,
        "merge delivered CSV files into the stored users or event counts",
    )
    add_arg("kind", choices=["users", "sessions"])

    add_arg = add_command(
        "stream",
        _stream,
        "keep a stored table current as Parquet files arrive in an input folder",
    )
    jobs = "event-files event-counts frequent-values new-values first-activity destinations monitor score rerank"
    add_arg("job", choices=jobs.split())
    add_arg(
        "--interval",
        help="such as '5 minutes'; without it the job stops once it has caught up",
    )
    add_arg("--max-files", type=int, help="most files per batch")
    add_arg("--scorer", help="for score and rerank: the output of the train command")
    add_arg(
        "--country-list",
        help="for destinations: the JSON list, in place of the countries table",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("destirank").setLevel(logging.INFO)
    try:
        options.run(Inputs(build_session(), options.data, dict(options.input)), options)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        parser.exit(
            2,
            f"destirank: there is nothing at {error.getMessageParameters()['path']}\n",
        )
    except MissingInputError as error:
        parser.exit(2, f"destirank: {error}\n")
