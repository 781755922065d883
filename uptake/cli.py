"""Predict who takes up an insurance offer."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from uptake.execution import cached
from uptake.insurance import RECIPE, SCORING_CSV, TRAINING_CSV
from uptake.operators.forest import ForestSettings
from uptake.operators.sampling import Sampling
from uptake.plans import prospect_scoring, steps
from uptake.plans.model import ResponseModel, load_preparation
from uptake.plans.profile import IncrementalProfile
from uptake.plans.train_and_score import train_and_score
from uptake.queries import (
    balance,
    exports,
    features,
    feeds,
    models,
    predictions,
    profiles,
    selection,
    wide,
)
from uptake.session import build_session
from uptake.sources.csv_headers import ingest_by_header
from uptake.sources.storage import publish_table, scratch_space
from uptake.sources.tables import read_table, stream_table
from uptake.streaming.feedback import ReplyMatching
from uptake.streaming.ingestion import LineIngestion
from uptake.streaming.monitoring import DailyProfile, RollingMetrics
from uptake.streaming.prospects import (
    CurrentProspects,
    ProspectPreparation,
    ProspectScoring,
)
from uptake.streaming.retraining import LineScoring, Retraining
from uptake.streaming.selection import RunningSelection

_QUERY_MODULES = (
    balance,
    exports,
    features,
    feeds,
    models,
    predictions,
    profiles,
    selection,
    wide,
)
QUERIES = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# The tables that each streaming job follows.
STREAM_SOURCES = {
    "ingest-lines": ["scoring_lines"],
    "score-lines": ["scoring_lines"],
    "selection": ["training_lines"],
    "retrain": ["training_lines"],
    "current-prospects": ["prospects"],
    "prepare-prospects": ["prospects"],
    "score-prospects": ["prospects"],
    "daily-profile": ["prospects"],
    "rolling-metrics": ["prediction_log"],
    "match-replies": ["prediction_log", "offer_replies"],
}
_JOBS_WITH_MODEL = ("score-lines", "prepare-prospects", "score-prospects")
_LINE_ENDINGS = {"cr": "\r", "lf": "\n"}
_MAX_DISPLAY_ROWS = 20


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(arguments)
    if getattr(args, "job", None) in _JOBS_WITH_MODEL and not args.model:
        parser.error(f"{args.job} needs --model")
    if getattr(args, "keep", None):
        if "output" not in inspect.signature(QUERIES[args.name]).parameters:
            parser.error(f"{args.name} has no reports or models to keep")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("uptake").setLevel(logging.INFO)
    return args.run(spark or build_session(), args) or 0


def _train_and_score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train on a labelled CSV export and write a prediction for each record of another."""
    train_and_score(
        spark, args.training, args.scoring, args.output, _build_job_options(args)
    )


def _prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the training and check sets of a labelled CSV export."""
    steps.prepare(spark, args.export, args.prepared, _build_job_options(args))


def _fit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train on prepared sets and save the model."""
    steps.train(spark, args.prepared, args.model, _build_job_options(args))


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report how well a saved model predicts a labelled CSV export."""
    steps.evaluate(
        spark, args.export, args.model, args.output, _build_job_options(args)
    )


def _predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a saved model's prediction for each record of a CSV export."""
    steps.score(spark, args.export, args.model, args.output, _build_job_options(args))


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store CSV files with columns in any order as one table, beside bad lines and bad files."""
    layout = SCORING_CSV if args.unlabelled else TRAINING_CSV
    with scratch_space(spark, "landing") as folder:
        landed, refused = ingest_by_header(
            spark, args.export, layout, f"{folder}/lines"
        )
        for name, rows in (landed._asdict() | {"refused": refused}).items():
            publish_table(rows, args.output, name)


def _validate(spark: SparkSession, args: argparse.Namespace) -> int:
    """List the malformed lines of a CSV export; the exit status is 1 if there are any."""
    layout = SCORING_CSV if args.unlabelled else TRAINING_CSV
    with scratch_space(spark, "landing") as folder:
        landed = steps.land_export(
            spark, args.export, layout, f"{folder}/lines", _build_job_options(args)
        )
        _write_or_show(landed.quarantine, args.output)
        return int(not landed.quarantine.isEmpty())


def _profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the new files of a labelled CSV export to a stored profile, and give its history."""
    stored = IncrementalProfile(spark, args.store, TRAINING_CSV)
    stored.add_folder(args.export)
    _write_or_show(stored.history(), args.output)


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train on the policyholders table and save the model."""
    policyholders = read_table(spark, args.data_dir, "policyholders")
    prospect_scoring.train(policyholders, args.model, _build_job_options(args).forest)


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the prospects table with a saved model."""
    prospect_scoring.score(
        read_table(spark, args.data_dir, "prospects"), args.model, args.output
    )


def _export_forest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Give a saved model's forest as a table of nodes."""
    _write_or_show(ResponseModel.load(spark, args.model).export(spark), args.output)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of tables."""
    keeping = {"output": args.keep} if args.keep else {}
    _write_or_show(QUERIES[args.name](spark, args.data_dir, **keeping), args.output)


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job, which keeps its tables and its progress in one folder."""
    folder, model = args.folder, args.model
    jobs = {
        "ingest-lines": lambda: LineIngestion(spark, folder, SCORING_CSV),
        "score-lines": lambda: LineScoring(spark, folder, model),
        "selection": lambda: RunningSelection(spark, folder, TRAINING_CSV, RECIPE),
        "retrain": lambda: Retraining(spark, folder, args.min_growth),
        "current-prospects": lambda: CurrentProspects(spark, folder),
        "prepare-prospects": lambda: ProspectPreparation(
            spark, folder, load_preparation(spark, model).bounds
        ),
        "score-prospects": lambda: ProspectScoring(spark, folder, model),
        "daily-profile": lambda: DailyProfile(spark, folder),
        "rolling-metrics": lambda: RollingMetrics(spark, folder),
        "match-replies": lambda: ReplyMatching(spark, folder),
    }
    streams = [
        stream_table(spark, args.data_dir, table) for table in STREAM_SOURCES[args.job]
    ]
    jobs[args.job]().start(*streams, every=args.every).awaitTermination()


def _build_job_options(args: argparse.Namespace) -> steps.JobOptions:
    """The options that a command has, and the defaults of the others."""

    def chosen(kind: type) -> dict:
        return {
            f.name: getattr(args, f.name) for f in fields(kind) if hasattr(args, f.name)
        }

    sampling = Sampling(**chosen(Sampling))
    forest = ForestSettings(**chosen(ForestSettings))
    ending = _LINE_ENDINGS[getattr(args, "ending", "cr")]
    return steps.JobOptions(
        sampling, forest, record_ending=ending, **chosen(steps.JobOptions)
    )


def _write_or_show(table: DataFrame, output: str | None) -> None:
    if output:
        table.write.parquet(output)
        return
    with cached(table):
        table.show(_MAX_DISPLAY_ROWS, truncate=60)
        if (n_rows := table.count()) > _MAX_DISPLAY_ROWS:
            print(
                f"{n_rows} rows in all. Use --output to get every one of them in full."
            )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="uptake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *paths: str) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        for path in paths:
            added.add_argument(path)
        return added

    whole_job = command(_train_and_score, "training", "scoring", "output")
    whole_job.add_argument(
        "--refit-on-scoring",
        action="store_true",
        help="learn bounds and codes anew from the scoring export",
    )
    prepare = command(_prepare, "export", "prepared")
    prepare.add_argument("--seed", type=int, default=Sampling.seed)
    fit = command(_fit, "prepared", "model")
    evaluate = command(_evaluate, "export", "model", "output")
    predict = command(_predict, "export", "model", "output")
    ingest = command(_ingest, "export", "output")
    validate = command(_validate, "export")
    profile = command(_profile, "export", "store")
    train = command(_train, "data_dir", "model")
    command(_score, "data_dir", "model", "output")
    export = command(_export_forest, "model")
    query = command(_query)
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of %(choices)s"
    )
    query.add_argument("data_dir")
    query.add_argument(
        "--keep", help="a folder for the query's reports, models and quarantine"
    )
    follow = command(_follow)
    follow.add_argument(
        "job", choices=STREAM_SOURCES, metavar="job", help="one of %(choices)s"
    )
    follow.add_argument("data_dir")
    follow.add_argument("folder")
    follow.add_argument("--model", help="the folder of a saved model")
    follow.add_argument(
        "--every", help="keep running, with a batch every '1 minute', for example"
    )
    follow.add_argument(
        "--min-growth",
        type=float,
        default=0.0,
        help="retrain only when the lines have grown by this share",
    )

    for preparing in (whole_job, prepare):
        preparing.add_argument(
            "--fit-on",
            choices=("training", "all"),
            default="training",
            help="the rows that bounds, selection, codes and weights are learned from",
        )
        preparing.add_argument(
            "--oversampling",
            type=float,
            default=Sampling.oversampling,
            help="the mean number of extra copies of each positive",
        )
    for reading in (whole_job, prepare, evaluate, predict):
        reading.add_argument(
            "--strict", action="store_true", help="fail on any malformed line"
        )
    for reading in (whole_job, prepare, evaluate, predict, validate):
        reading.add_argument(
            "--by-header",
            action="store_true",
            help="find the columns by each file's first line",
        )
    for reading in (ingest, validate):
        reading.add_argument(
            "--unlabelled", action="store_true", help="the export has no Response"
        )
    for writing in (whole_job, predict):
        writing.add_argument(
            "--record-ending", choices=_LINE_ENDINGS, default="cr", dest="ending"
        )
    for fitting in (whole_job, fit, train):
        for setting in fields(ForestSettings):
            option = f"--{setting.name.replace('_', '-')}"
            fitting.add_argument(option, type=int, default=setting.default)
    for listing in (validate, profile, export, query):
        listing.add_argument(
            "--output", help="write all rows to this new Parquet folder"
        )
    return parser
