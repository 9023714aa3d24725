"""Command-line interface for named queries on a data directory and jobs with explicit paths."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.applicants.features import read_applications
from riskloom.plans.applicants.jobs import prepare_applications
from riskloom.plans.credit_models import boosting, scorecard, scoring
from riskloom.plans.credit_models.comparison import compare_models
from riskloom.plans.credit_models.segmentation import name_segments, segment_applicants
from riskloom.plans.crm.marts import build_marts
from riskloom.plans.images import classifier
from riskloom.plans.images.catalog import read_files
from riskloom.plans.meters import forecasting
from riskloom.plans.meters.cleaning import clean_feed
from riskloom.plans.meters.lines import build_power_series, read_lines
from riskloom.plans.recovery.cure_score import score_collections
from riskloom.session import build_session
from riskloom.sources.sinks import export_csv, write_table

QUERY_MODULES = (
    "riskloom.plans.ledger.queries",
    "riskloom.plans.portfolio.queries",
    "riskloom.plans.recovery.queries",
    "riskloom.plans.crm.queries",
    "riskloom.plans.scores.queries",
    "riskloom.plans.applicants.queries",
    "riskloom.plans.credit_models.queries",
    "riskloom.plans.meters.queries",
    "riskloom.plans.images.queries",
    "riskloom.streaming.queries",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions by name. Each takes a session and a data directory."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in vars(import_module(module)).items()
        if inspect.isfunction(query)
        and query.__module__ == module
        and not name.startswith("_")
    }


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output_dir: str,
    csv: bool = False,
    **options: object,
) -> None:
    """Run a named query on a data directory and write its result under that name."""
    query = discover_queries()[name]
    query_params = inspect.signature(query).parameters
    if unknown := sorted(set(options) - set(query_params)):
        raise ValueError(f"{name} does not take {', '.join(unknown)}")
    if "output_dir" in query_params:
        options["output_dir"] = output_dir
    write = export_csv if csv else write_table
    write(query(spark, data_dir, **options), output_dir, name)


def train_logistic(spark: SparkSession, input_path: str, model_dir: str) -> None:
    """Fit and save the logistic default model."""
    scoring.train_logistic_model(read_applications(spark, input_path), model_dir)


def serve_forecasts(
    spark: SparkSession,
    input_path: str,
    id_pattern: str | None = None,
    **options: object,
) -> None:
    """Forecast each meter's load for the coming hours with the saved model."""
    forecasting.serve_forecasts(
        build_power_series(read_lines(spark, input_path, id_pattern)), **options
    )


def classify_images(spark: SparkSession, data_path: str, **options: object) -> None:
    """Classify uploaded images with the saved model."""
    classifier.predict(read_files(spark, data_path), **options)


def weighting(text: str) -> float | str:
    """Parse a class weighting from a command-line argument."""
    return text if text == boosting.BALANCED else float(text)


def parse_tree_settings(text: str) -> boosting.TreeSettings:
    """Parse a JSON object of overrides for the default tree settings."""
    return boosting.TreeSettings(**json.loads(text))


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Omitted options use the job's defaults."""
    parser = argparse.ArgumentParser(prog="riskloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, job: Callable, *path_args: str, **options: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(job), argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(job=job)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        for option, arg_type in options.items():
            subparser.add_argument(f"--{option.replace('_', '-')}", type=arg_type)
        return subparser

    parse_date = date.fromisoformat
    train_args = ("input_path", "model_dir")
    query_parser = add_command(
        "query",
        run_query,
        as_of=parse_date,
        month=parse_date,
        first=str,
        last=str,
        trials=int,
    )
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument("output_dir")
    query_parser.add_argument("--csv", action="store_true")
    crm_parser = add_command(
        "crm-marts",
        build_marts,
        "offers_path",
        "sellers_path",
        "output_dir",
        as_of=parse_date,
    )
    crm_parser.add_argument("--calls", dest="calls_paths", nargs="+", required=True)
    add_command("prepare", prepare_applications, "input_path", "output_dir")
    add_command("train-logistic", train_logistic, *train_args)
    tuning_options = {"weighting": weighting, "trials": int, "seed": int}
    add_command(
        "train-boosted", boosting.train_boosted_model, *train_args, **tuning_options
    )
    tree_options = {"settings": parse_tree_settings}
    score_args = (*train_args, "output_dir")
    add_command(
        "portfolio", scoring.train_and_score_portfolio, *score_args, **tree_options
    )
    add_command("score-portfolio", scoring.score_portfolio, *score_args)
    add_command("train-scorecard", scorecard.train_scorecard, *train_args)
    add_command("score-by-card", scorecard.score_by_card, *score_args)
    add_command(
        "compare-models",
        compare_models,
        "input_path",
        "output_dir",
        seed=int,
        **tree_options,
    )
    add_command("name-segments", name_segments, *train_args, seed=int)
    add_command("segment", segment_applicants, *train_args, clusters=int, seed=int)
    add_command(
        "score",
        scoring.score_applications,
        *train_args,
        "output_dir",
        kind=str,
        reasons=int,
    )
    ledger_args = "balances_path", "payments_path", "scores_path"
    add_command(
        "score-collections",
        score_collections,
        *ledger_args,
        "model_dir",
        first_held_out=int,
    )
    add_command("clean-meters", clean_feed, "input_path", "output_dir", id_pattern=str)
    window_options = {"window": int, "horizon": int}
    train_multivariate = forecasting.train_multivariate
    for train_parser in (
        add_command(
            "train-forecaster",
            forecasting.train_forecaster,
            *train_args,
            **window_options,
        ),
        add_command(
            "train-multivariate",
            train_multivariate,
            *train_args,
            measures=str.split,
            **window_options,
        ),
    ):
        train_parser.add_argument("--cleaned", action="store_true")
    add_command("forecast", serve_forecasts, *score_args, hours=int, id_pattern=str)
    add_command(
        "train-pictures",
        classifier.train_classifier,
        "data_path",
        "model_dir",
        image_size=int,
    )
    add_command(
        "classify",
        classify_images,
        "data_path",
        "model_dir",
        "output_dir",
        threshold=float,
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("command")
    if name == "list":
        print(
            "\n".join(
                f"{query_name:32}{_get_docstring_summary(query)}"
                for query_name, query in discover_queries().items()
            )
        )
    else:
        spark = SparkSession.getActiveSession() or build_session(f"riskloom {name}")
        options.pop("job")(spark, **options)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
