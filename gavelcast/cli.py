"""The command line: one subcommand per job."""

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from gavelcast.catalog import REPORTS, STREAMS
from gavelcast.columns import FIRST_CURVE_DAY
from gavelcast.ml.forest import ForestSettings
from gavelcast.ml.model import BidModel
from gavelcast.ml.search import SHORT_SEARCH, Search
from gavelcast.ml.splits import HOLDOUT_FRACTION
from gavelcast.operators.lots import eligible_auctions
from gavelcast.plans import (
    curves,
    experiments,
    features,
    quality,
    rehearsals,
    scoring,
    training,
)
from gavelcast.plans.feature_store import FeatureStore
from gavelcast.publishing.accuracy import prediction_errors
from gavelcast.publishing.destinations import open_predictions
from gavelcast.publishing.exports import FORMAT_OPTIONS, Exports
from gavelcast.publishing.publish import PredictionsTable, Publisher
from gavelcast.session import build_session
from gavelcast.settings import CUTOFF_DAYS, DEFAULT_CUTOFF_DAY, Eligibility
from gavelcast.sources.database import Database, DatabaseTable, extract_sources
from gavelcast.sources.tables import Sources
from gavelcast.sources.versioned import Layout, VersionedTable
from gavelcast.sources.workspace import clear_workspace, write_result

DEFAULT_MODEL = "models/bids"
REPORTS_FOLDER = "reports"

CUTOFF_DAY_ARG_KWARGS = {
    "type": int,
    "choices": range(FIRST_CURVE_DAY + 1, 0),
    "metavar": "DAY",
}

# The options of ``report`` and ``stream``, each with the parameters through which a job can take it.
OPTION_TO_PARAMETERS = {
    "cutoff_day": {"cutoff_day", "cutoff_days", "setup"},
    "as_of": {"as_of", "rules", "setup"},
    "before_auction": {"rules", "setup"},
    "auction": {"auction"},
    "model": {"model_path"},
    "trees": {"search", "settings", "setup"},
    "depth": {"search", "settings", "setup"},
    "tasks": {"search", "settings", "setup"},
    "quick": {"search"},
    "draws": {"search"},
    "folds": {"search", "folds"},
    "keep": {"output", "models"},
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job and remove its intermediate tables; mistakes in the input end with a plain message."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("gavelcast").setLevel(logging.INFO)
    spark = build_session()
    try:
        options.job(spark, options)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        raise SystemExit(f"gavelcast: {error}") from error
    finally:
        clear_workspace(spark)


def build_parser() -> ArgumentParser:
    """The parser; each subcommand leaves the function that runs it in ``job``."""
    parser = ArgumentParser(
        prog="gavelcast", description="Forecast the bids on auction lots."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        job: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = job.__name__.removeprefix("_run_").replace("_", "-")
        sub = commands.add_parser(
            name,
            help=job.__doc__,
            description=job.__doc__,
            formatter_class=RawDescriptionHelpFormatter,
        )
        sub.set_defaults(job=job)
        for add_options in option_groups:
            add_options(sub)
        return sub

    sub = command(
        _run_train,
        _add_data,
        _add_cutoff_day,
        _add_history,
        _add_search,
        _add_evaluation,
    )
    sub.add_argument(
        "--model",
        "--output-model",
        default=DEFAULT_MODEL,
        help="where to save the model",
    )

    sub = command(
        _run_train_daily, _add_data, _add_history, _add_search, _add_evaluation
    )
    sub.add_argument(
        "--models", default="models", help="folder for one model per cut-off day"
    )
    sub.add_argument(
        "--cutoff-days",
        nargs="+",
        default=CUTOFF_DAYS,
        help="days to train for",
        **CUTOFF_DAY_ARG_KWARGS,
    )

    sub = command(
        _run_retrain,
        _add_data,
        _add_cutoff_day,
        _add_as_of,
        _add_forest,
        _add_saved_model,
    )
    sub.add_argument(
        "--before-auction",
        type=int,
        required=True,
        help="train below this id and test from it on",
    )

    sub = command(
        _run_explain, _add_data, _add_cutoff_day, _add_saved_model, _add_output
    )
    sub.add_argument(
        "--auction",
        "--remid",
        type=int,
        required=True,
        help="id of the auction to explain",
    )

    sub = command(
        _run_score,
        _add_data,
        _add_cutoff_day,
        _add_saved_model,
        _add_exports,
        _add_predictions,
        _add_modes,
    )
    sub.add_argument(
        "--auction",
        "--remid",
        type=int,
        required=True,
        help="id of the auction to score",
    )
    sub.add_argument(
        "--auction-date",
        "--fecha-subasta",
        type=date.fromisoformat,
        required=True,
        help="YYYY-MM-DD",
    )

    sub = command(
        _run_score_upcoming,
        _add_data,
        _add_as_of,
        _add_exports,
        _add_predictions,
        _add_modes,
    )
    sub.add_argument(
        "--models", default="models", help="folder with one model per cut-off day"
    )

    sub = command(
        _run_backtest, _add_data, _add_cutoff_day, _add_as_of, _add_forest, _add_exports
    )
    sub.add_argument(
        "--auction", "--remid", type=int, required=True, help="id of a past auction"
    )

    command(_run_accuracy, _add_data, _add_predictions, _add_output)
    command(_run_rescore, _add_data, _add_history, _add_saved_model, _add_output)

    sub = command(_run_features, _add_data, _add_cutoff_day, _add_history, _add_output)
    sub.add_argument(
        "--auction", type=int, help="build this auction's scoring features instead"
    )

    sub = command(_run_backfill, _add_data, _add_cutoff_day, _add_output)
    sub.add_argument(
        "--commits", type=int, default=8, help="number of steps to commit the work in"
    )

    command(_run_refresh, _add_data, _add_cutoff_day, _add_output)
    command(_run_merge_curve, _add_data, _add_layout, _add_output)
    command(_run_validate, _add_data, _add_output)

    sub = command(_run_extract, _add_output)
    sub.add_argument("--database", help="JDBC address (default: GAVELCAST_DB_URL)")
    sub.add_argument(
        "--remote",
        action="append",
        default=[],
        metavar="TABLE=NAME",
        help="a table's remote name",
    )
    sub.add_argument(
        "--auctions",
        type=int,
        nargs="+",
        help="copy only what scoring these auctions needs",
    )
    sub.add_argument(
        "--query", help="copy the result of this SQL query instead of the source tables"
    )
    sub.add_argument(
        "--split-by",
        nargs="+",
        default=[],
        help="integer columns for reading the query in parallel",
    )
    sub.add_argument(
        "--connections", type=int, default=16, help="parallel connections per table"
    )

    sub = command(
        _run_stream,
        _add_data,
        _add_cutoff_day,
        _add_saved_model,
        _add_layout,
        _add_output,
    )
    _add_choice_args(sub, STREAMS)
    sub.set_defaults(cutoff_day=None, model=None)
    sub.add_argument(
        "--landing",
        required=True,
        help="folder with a subfolder of arriving files per table",
    )
    sub.add_argument(
        "--every", help='keep running with this interval, such as "1 minute"'
    )
    sub.add_argument("--files-per-batch", type=int)

    sub = command(_run_obsolete)
    sub.add_argument(
        "--table",
        required=True,
        help="folder of a table that a job or stream maintains",
    )

    sub = command(_run_report, _add_data, _add_cutoff_day, _add_history, _add_search)
    _add_choice_args(sub, REPORTS)
    sub.set_defaults(cutoff_day=None, as_of=None)
    sub.add_argument("--auction", type=int, help="id of the auction to report on")
    sub.add_argument(
        "--output",
        help="new folder for the result; without it the first rows are printed",
    )
    sub.add_argument(
        "--keep",
        help="new folder for the report's models or wide table (default: reports/NAME/TIME)",
    )
    return parser


def _run_train(spark: SparkSession, options: Namespace) -> None:
    """Search forest settings, report held-out errors, refit on all lots and save the model."""
    scope = options.data, options.cutoff_day, _build_eligibility_rules(options)
    training.train_bid_model(
        spark,
        *scope,
        _build_search_settings(options),
        options.model,
        options.holdout,
        options.top,
    )


def _run_train_daily(spark: SparkSession, options: Namespace) -> None:
    """Train as the train command does for each cut-off day that score-upcoming uses."""
    scope = options.data, tuple(options.cutoff_days), _build_eligibility_rules(options)
    training.train_daily_models(
        spark,
        *scope,
        _build_search_settings(options),
        options.models,
        options.holdout,
        options.top,
    )


def _run_retrain(spark: SparkSession, options: Namespace) -> None:
    """Train a candidate and let it replace the saved model if it does better on auctions that neither has seen."""
    scope = options.before_auction, options.cutoff_day, Eligibility(options.as_of)
    training.promote_if_better(
        Sources(spark, options.data),
        options.model,
        *scope,
        _build_forest_settings(options),
    ).show()


def _run_explain(spark: SparkSession, options: Namespace) -> None:
    """Split the prediction of each lot of one auction into the contributions of its features."""
    shares = scoring.explain_auction(
        Sources(spark, options.data), options.model, options.auction, options.cutoff_day
    )
    write_result(shares, "contributions", options.output)


def _run_score(spark: SparkSession, options: Namespace) -> None:
    """Predict the final bids of one auction's lots, export them and publish them."""
    sources = Sources(spark, options.data)
    publisher = _build_publisher(spark, options)
    scoring.score_auction(
        sources,
        options.model,
        publisher,
        options.auction,
        options.auction_date,
        options.cutoff_day,
    )


def _run_score_upcoming(spark: SparkSession, options: Namespace) -> None:
    """Score and publish every vehicle auction that is two to four days away."""
    sources = Sources(spark, options.data)
    publisher = _build_publisher(spark, options)
    scoring.score_due_auctions(
        sources, options.models, publisher, scoring.due_auctions(sources, options.as_of)
    )


def _run_backtest(spark: SparkSession, options: Namespace) -> None:
    """Train on the auctions before a past one, score it in test mode and report the errors."""
    exports = Exports(spark, options.exports, options.format)
    rules = Eligibility(options.as_of)
    settings = ForestSettings(options.trees, options.depth)
    rehearsals.backtest_auction(
        spark,
        options.data,
        options.auction,
        options.cutoff_day,
        rules,
        settings,
        exports,
    )


def _run_accuracy(spark: SparkSession, options: Namespace) -> None:
    """Compare the published predictions with the real bids, where those are known by now."""
    sources = Sources(spark, options.data)
    errors = prediction_errors(
        _table(spark, options).read(), sources.lots, sources.auctions
    )
    write_result(errors, "accuracy", options.output)


def _run_rescore(spark: SparkSession, options: Namespace) -> None:
    """Score the lots of all auctions with a saved model; give the date and bound that it was trained with."""
    sources = Sources(spark, options.data)
    model = BidModel.load(spark, options.model)
    rows = features.build_scoring_rows(sources, [model.cutoff_day])
    scoring.rescore(
        rows,
        model,
        eligible_auctions(sources.auctions, _build_eligibility_rules(options)),
        options.output,
    )


def _run_features(spark: SparkSession, options: Namespace) -> None:
    """Write the wide training table."""
    if options.auction is None:
        features.training_features(
            spark,
            options.data,
            options.cutoff_day,
            _build_eligibility_rules(options),
            options.output,
        )
    else:
        features.scoring_features(
            spark, options.data, options.auction, options.cutoff_day, options.output
        )


def _run_backfill(spark: SparkSession, options: Namespace) -> None:
    """Store the scoring features of all auctions, resuming where an earlier run stopped."""
    FeatureStore(spark, options.output, options.cutoff_day).refresh(
        Sources(spark, options.data), options.commits
    )


def _run_refresh(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the stored features of the auctions that new or late rows touch."""
    FeatureStore(spark, options.output, options.cutoff_day).refresh(
        Sources(spark, options.data)
    )


def _run_merge_curve(spark: SparkSession, options: Namespace) -> None:
    """Merge curve loads into a table with one row per vehicle and day."""
    curves.kpi_curve_upsert(spark, options.data, options.output, _layout(options))


def _run_validate(spark: SparkSession, options: Namespace) -> None:
    """Check the source tables and set failing rows aside."""
    quality.validate_sources(spark, options.data, options.output).show(truncate=False)


def _run_extract(spark: SparkSession, options: Namespace) -> None:
    """Copy the source tables from a relational database."""
    database = Database.from_environment(spark, options.connections, options.database)
    if options.query:
        write_result(
            database.read_query(options.query, options.split_by),
            "query result",
            options.output,
        )
    else:
        remote_names = dict(pair.split("=", 1) for pair in options.remote)
        extract_sources(
            database,
            options.output,
            remote_names=remote_names,
            auctions=options.auctions,
        )


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Keep a table current as files arrive."""
    stream = STREAMS[options.name]
    offered = {
        "cutoff_day": options.cutoff_day,
        "model_path": options.model or DEFAULT_MODEL,
    }
    taken = {
        name: offered[name]
        for name in _validate_job_parameters(stream, options)
        if offered.get(name)
    }
    job = stream(
        Sources(spark, options.data), options.output, **taken, layout=_layout(options)
    )
    job.start(
        options.landing, options.every, options.files_per_batch
    ).awaitTermination()


def _run_obsolete(spark: SparkSession, options: Namespace) -> None:
    """List a table's folders that its current version does not use; they may be removed between writes."""
    for folder in VersionedTable(spark, options.table).obsolete_folders():
        print(folder)


def _run_report(spark: SparkSession, options: Namespace) -> None:
    """Run a report or an experiment; an option that it has no use for is refused."""
    report = REPORTS[options.name]
    day = options.cutoff_day or DEFAULT_CUTOFF_DAY
    keep = (
        options.keep
        or f"{REPORTS_FOLDER}/{options.name}/{datetime.now():%Y%m%d-%H%M%S}"
    )
    offers = {
        "cutoff_day": lambda: day,
        "as_of": lambda: _build_eligibility_rules(options).as_of,
        "rules": lambda: _build_eligibility_rules(options),
        "auction": lambda: options.auction,
        "folds": lambda: options.folds,
        "search": lambda: _build_search_settings(options),
        "settings": lambda: _build_forest_settings(options),
        "setup": lambda: experiments.Setup(
            day,
            rules=_build_eligibility_rules(options),
            forest=_build_forest_settings(options),
        ),
        "cutoff_days": lambda: options.cutoff_day and [day],
        "output": lambda: keep,
        "models": lambda: keep,
    }
    values = {
        name: offers[name]()
        for name in _validate_job_parameters(report, options)
        if name in offers
    }
    rows = report(
        spark,
        options.data,
        **{name: value for name, value in values.items() if value is not None},
    )
    if options.output:
        write_result(rows, options.name, options.output)
    else:
        rows.show(truncate=40)


def _validate_job_parameters(job: Callable, options: Namespace) -> set[str]:
    """The names of a report's or stream's parameters, provided that they can take all options that were given."""
    names = set(inspect.signature(job).parameters)
    for option, takers in OPTION_TO_PARAMETERS.items():
        if getattr(options, option, None) is not None and not names & takers:
            raise ValueError(
                f"{options.name} has no use for --{option.replace('_', '-')}"
            )
    return names


def _build_eligibility_rules(options: Namespace) -> Eligibility:
    return Eligibility(options.as_of or date.today(), options.before_auction)


def _build_search_settings(options: Namespace) -> Search:
    chosen = {"draws": options.draws, "folds": options.folds, "tasks": options.tasks}
    chosen |= {
        "n_trees": tuple(options.trees or ()),
        "max_depth": tuple(options.depth or ()),
    }
    defaults = SHORT_SEARCH if options.quick else Search()
    return replace(defaults, **{key: value for key, value in chosen.items() if value})


def _build_forest_settings(options: Namespace) -> ForestSettings:
    chosen = {"n_trees": options.trees, "max_depth": options.depth}
    if any(len(values or ()) > 1 for values in chosen.values()):
        raise ValueError("without a search, --trees and --depth take one value each")
    return ForestSettings(
        tasks=options.tasks,
        **{key: values[0] for key, values in chosen.items() if values},
    )


def _layout(options: Namespace) -> Layout:
    return Layout(options.buckets, keep_versions=options.keep_versions)


def _table(spark: SparkSession, options: Namespace) -> PredictionsTable:
    if options.database_table:
        database = Database.from_environment(spark, url=options.database)
        return DatabaseTable(database, options.database_table, split_by=["loteid"])
    return open_predictions(spark, options.database, options.table)


def _build_publisher(spark: SparkSession, options: Namespace) -> Publisher:
    exports = Exports(spark, options.exports, options.format)
    return Publisher(exports, _table(spark, options), options.test, options.no_table)


def _add_data(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data", required=True, help="folder with one <table>.parquet per source table"
    )


def _add_output(parser: ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help="folder for the result")


def _add_cutoff_day(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--cutoff-day",
        "--dia-remate",
        default=DEFAULT_CUTOFF_DAY,
        help=f"last day of interest to use, counted from the auction day (default: {DEFAULT_CUTOFF_DAY})",
        **CUTOFF_DAY_ARG_KWARGS,
    )


def _add_as_of(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="the date to take as today",
    )


def _add_history(parser: ArgumentParser) -> None:
    _add_as_of(parser)
    parser.add_argument(
        "--before-auction",
        "--remid",
        type=int,
        help="learn only from auctions with a lower id",
    )


def _add_forest(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--trees",
        type=int,
        nargs="+",
        help="trees per forest, or the numbers that a search tries",
    )
    parser.add_argument(
        "--depth",
        type=int,
        nargs="+",
        help="greatest depth of a tree, or those that a search tries",
    )
    parser.add_argument(
        "--tasks",
        type=int,
        help="tasks to deal the training rows over (default: one per core)",
    )


def _add_search(parser: ArgumentParser) -> None:
    _add_forest(parser)
    parser.add_argument(
        "--quick",
        action="store_const",
        const=True,
        help="try 2 settings on 2 folds, not 25 on 5",
    )
    parser.add_argument("--draws", type=int, help="number of settings to try")
    parser.add_argument("--folds", type=int, help="number of cross-validation folds")


def _add_evaluation(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--holdout",
        type=float,
        default=HOLDOUT_FRACTION,
        help="share of lots to judge the model on",
    )
    parser.add_argument(
        "--top",
        type=int,
        default=training.TOP_FEATURES,
        help="number of top features to report",
    )


def _add_layout(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--buckets",
        type=int,
        default=Layout.buckets,
        help="partitions per auction of a new table",
    )
    parser.add_argument(
        "--keep-versions",
        type=int,
        help="remove this run's own files once superseded this often",
    )


def _add_saved_model(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--model",
        "--input-model",
        default=DEFAULT_MODEL,
        help="where the model was saved",
    )


def _add_exports(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--exports", default="exports", help="root of the folders for the sales team"
    )
    parser.add_argument(
        "--format",
        choices=FORMAT_OPTIONS,
        default="parquet",
        help="format of the exported files",
    )


def _add_predictions(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--database", help="JDBC address or folder that holds the predictions table"
    )
    parser.add_argument(
        "--table", help="name or folder of the predictions table (default: predictions)"
    )
    parser.add_argument(
        "--database-table",
        help="use this table of the JDBC database, by default GAVELCAST_DB_URL",
    )


def _add_modes(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--test",
        action="store_true",
        help="export to a test folder and leave the table alone",
    )
    parser.add_argument(
        "--no-table", "--no-sql", action="store_true", help="export only"
    )


def _add_choice_args(parser: ArgumentParser, choices: dict[str, Callable]) -> None:
    parser.add_argument(
        "name", choices=choices, metavar="NAME", help="one of the names below"
    )
    parser.epilog = "\n".join(
        f"{name}\n    {choice.__doc__.splitlines()[0]}"
        for name, choice in choices.items()
    )
