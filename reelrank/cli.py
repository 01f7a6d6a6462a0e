"""The command line: run, train, score, ingest and query."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelrank.plans.hybrid import STAGES, HybridRun
from reelrank.plans.ingest import FeedTable
from reelrank.plans.training import score_saved, train_recommender
from reelrank.queries import (
    deliveries,
    factors,
    features,
    logs,
    ranking,
    runs,
    streams,
    trees,
)
from reelrank.session import build_session, write_table
from reelrank.settings import LOW_COST_OVERRIDES, Settings, load_default_settings
from reelrank.sources.data_folder import DataFolder, SourceError, read_log
from reelrank.sources.feeds import FEEDS

QUERY_MODULES = (runs, logs, features, factors, trees, ranking, deliveries, streams)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelrank").setLevel(logging.INFO)
    try:
        options.command(build_session(options.master, dict(options.conf)), options)
    except (SourceError, FileNotFoundError) as exc:
        print(f"reelrank: {exc}", file=sys.stderr)
        return 1
    return 0


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined query functions, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train, score the test log, and store lists, metrics and feature importances."""
    run = HybridRun(
        _build_data_folder(spark, options), options.output, _settings(options)
    )
    run.run(options.stop_after)
    if "metrics" in run.finished:
        for row in run.table("metrics_report").orderBy("line_no").collect():
            print(row.line_text)
        top_features = run.table("top_features").orderBy(
            "model_name", "importance_rank"
        )
        top_features.show(2 * run.settings.top_features, truncate=False)


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fit and save a recommender without reading the test log."""
    train_recommender(
        _build_data_folder(spark, options), options.output, _settings(options)
    )


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score a viewing log with a saved recommender."""
    scored = score_saved(options.model, read_log(spark, options.views), options.output)
    print(f"Scored {scored.count()} rows.")


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the new CSV files of a landing folder into a typed table."""
    table = FeedTable(spark, FEEDS[options.feed], options.output)
    table.load_folder(options.landing)
    record_count = table.records().count()
    rejected_count = table.rejected_files().count()
    print(
        f"The table has {record_count} rows; {rejected_count} files are in quarantine."
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show or store the result of a ready-made query."""
    query, option_values = get_query_registry()[options.name], vars(options)
    accepted_params = inspect.signature(query).parameters.keys() & {
        "settings",
        "output",
    }
    if options.settings and "settings" not in accepted_params:
        raise SystemExit(f"reelrank: {options.name} has no settings.")
    result = query(
        spark, options.data, **{name: option_values[name] for name in accepted_params}
    )
    if options.output:
        write_table(result, f"{options.output}/results", options.name)
    else:
        result.show(truncate=False)


def _build_data_folder(spark: SparkSession, options: argparse.Namespace) -> DataFolder:
    return DataFolder(
        spark, options.data, {name: path or None for name, path in options.table}
    )


def _settings(options: argparse.Namespace) -> Settings:
    settings = options.settings or load_default_settings()
    return settings.changed(LOW_COST_OVERRIDES) if options.low_cost else settings


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _changed_settings(text: str) -> Settings:
    try:
        return load_default_settings().changed(json.loads(text))
    except (TypeError, ValueError, AttributeError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelrank", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    key_value_kwargs = {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }

    def add_command(name: str, command: Callable[..., None]) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        sub.add_argument(
            "--output", required=name != "query", help="folder to write into"
        )
        sub.add_argument(
            "--master", help="Spark master, if spark-submit does not set it"
        )
        sub.add_argument("--conf", **key_value_kwargs, help="a Spark setting")
        return sub

    run = add_command("run", _run)
    train = add_command("train", _train)
    query = add_command("query", _query)
    for sub in (run, train, query):
        sub.add_argument("--data", required=True, help="folder with the source tables")
        sub.add_argument(
            "--settings",
            type=_changed_settings,
            metavar="JSON",
            help='changes to the defaults, such as {"trees": {"round_budget": 100}}',
        )
    for sub in (run, train):
        sub.add_argument(
            "--table",
            **key_value_kwargs,
            help="another path for a table; empty if absent",
        )
        sub.add_argument(
            "--low-cost", action="store_true", help="use samples of both logs"
        )
    run.add_argument(
        "--stop-after", choices=STAGES, default="metrics", help="last stage to do"
    )
    query.add_argument(
        "name", choices=sorted(get_query_registry()), metavar="NAME", help="%(choices)s"
    )

    score = add_command("score", _score)
    score.add_argument(
        "--model", required=True, help="output folder of a run or a training"
    )
    score.add_argument("--views", required=True, help="viewing log, as Parquet or CSV")

    ingest = add_command("ingest", _ingest)
    ingest.add_argument("--feed", required=True, choices=FEEDS)
    ingest.add_argument(
        "--landing", required=True, help="folder of files named <id>.csv"
    )
    return parser
