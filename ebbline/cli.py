"""Command-line interface for the batch job, the churn study, scoring with a saved model and built-in queries."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ebbline.config import ChurnConfig
from ebbline.errors import InvalidInputError, NoSourceError
from ebbline.models.selection import default_candidates
from ebbline.models.store import load_model
from ebbline.operators.bands import risk_band_summary
from ebbline.operators.cleaning import clean_orders
from ebbline.plans.batch_run import churn_batch_run
from ebbline.plans.scoring import ModelRelease, score_current_customers
from ebbline.plans.study import churn_study_run
from ebbline.queries.catalog import all_queries
from ebbline.session import build_session
from ebbline.sinks.batch_tables import BatchTable
from ebbline.sinks.tables import CatalogTables, ParquetTables, TableStore
from ebbline.sources.api_client import ApiSettings
from ebbline.sources.loader import OrderSources, load_orders

log = logging.getLogger(__name__)

API_KEY_ENV_VAR = "EBBLINE_API_KEY"
MODEL_KINDS = ("logistic", "forest", "boosted")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ebbline").setLevel(logging.INFO)
    try:
        options.run(options)
    except (InvalidInputError, NoSourceError) as error:
        log.error("%s", error)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    cluster_parser = argparse.ArgumentParser(add_help=False)
    cluster_parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )

    io_parser = argparse.ArgumentParser(add_help=False, parents=[cluster_parser])
    io_parser.add_argument(
        "--input",
        metavar="FOLDER",
        help="drop folder with order CSV files or workbooks",
    )
    io_parser.add_argument(
        "--output",
        metavar="FOLDER",
        required=True,
        help="receives reports, tables and the model",
    )
    io_parser.add_argument(
        "--namespace",
        help="publish the tables to this catalog namespace instead of --output",
    )
    io_parser.add_argument(
        "--api-url",
        help=f"address of the order API; its key is read from {API_KEY_ENV_VAR}",
    )
    io_parser.add_argument(
        "--api-from", metavar="DATE", help="start of the period to pull"
    )
    io_parser.add_argument("--api-to", metavar="DATE", help="end of the period to pull")
    io_parser.add_argument(
        "--api-page-size", metavar="N", type=int, default=ApiSettings.page_size
    )
    io_parser.add_argument(
        "--api-strict",
        action="store_true",
        help="fail if a pull breaks off before its last page",
    )

    model_parser = argparse.ArgumentParser(add_help=False)
    model_parser.add_argument("--seed", type=int, default=ChurnConfig.seed)
    model_parser.add_argument(
        "--churn-days", metavar="N", type=int, default=ChurnConfig.churn_days
    )
    model_parser.add_argument(
        "--frequency-threshold",
        metavar="N",
        type=int,
        default=ChurnConfig.frequency_threshold,
    )
    model_parser.add_argument(
        "--model-version", metavar="LABEL", default=ChurnConfig.model_version
    )
    model_parser.add_argument(
        "--models",
        nargs="+",
        choices=MODEL_KINDS,
        default=MODEL_KINDS,
        help="the candidates",
    )
    model_parser.add_argument(
        "--calibrated", action="store_true", help="publish calibrated scores"
    )

    parser = argparse.ArgumentParser(
        prog="ebbline", description="Customer churn analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    batch = subparsers.add_parser(
        "batch",
        parents=[io_parser, model_parser],
        help="choose a model and publish risk scores",
    )
    batch.set_defaults(run=_train, job=churn_batch_run)
    study = subparsers.add_parser(
        "study",
        parents=[io_parser, model_parser],
        help="the same with refunds and chart data",
    )
    study.set_defaults(run=_train, job=churn_study_run)
    score = subparsers.add_parser(
        "score", parents=[io_parser], help="score today's customers with a saved model"
    )
    score.add_argument(
        "--model",
        metavar="FOLDER",
        required=True,
        help="the model folder of an earlier run",
    )
    score.set_defaults(run=_score)
    query = subparsers.add_parser(
        "query",
        parents=[cluster_parser],
        help="run a ready-made query and store its result",
    )
    query.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="see the list command"
    )
    query.add_argument(
        "--data", metavar="FOLDER", required=True, help="holds the Parquet tables"
    )
    query.add_argument(
        "--output",
        metavar="FOLDER",
        required=True,
        help="receives the result and any reports",
    )
    query.set_defaults(run=_run_query)
    expired = subparsers.add_parser(
        "expired",
        parents=[cluster_parser],
        help="list the batches that a table no longer needs",
    )
    expired.add_argument(
        "table",
        metavar="FOLDER",
        help="a table that a stream or an incremental job keeps",
    )
    expired.set_defaults(run=_list_expired_folders)
    subparsers.add_parser("list", help="describe the ready-made queries").set_defaults(
        run=_list_queries
    )
    return parser


def _train(options: argparse.Namespace) -> None:
    config = ChurnConfig(
        seed=options.seed,
        churn_days=options.churn_days,
        frequency_threshold=options.frequency_threshold,
        model_version=options.model_version,
    )
    learners = dict(zip(MODEL_KINDS, default_candidates(config.seed), strict=True))
    candidates = [
        learner for kind, learner in learners.items() if kind in options.models
    ]
    sources = _open_sources(_get_session(options), options)
    _show_risk_bands(
        options.job(
            sources,
            options.output,
            config,
            candidates,
            options.calibrated,
            _store(options),
        )
    )


def _score(options: argparse.Namespace) -> None:
    spark = _get_session(options)
    model, manifest = load_model(spark, options.model)
    release = ModelRelease(
        model, manifest.model_name, manifest.model_version, manifest.calibration_used
    )
    transactions = clean_orders(
        load_orders(_open_sources(spark, options), options.output).stored().orders
    )
    _show_risk_bands(
        score_current_customers(
            release, transactions, _store(options), manifest.churn_days
        )
    )


def _run_query(options: argparse.Namespace) -> None:
    query = all_queries()[options.name]
    query_kwargs = (
        {"output_dir": options.output}
        if "output_dir" in inspect.signature(query).parameters
        else {}
    )
    result_df = query(_get_session(options), options.data, **query_kwargs)
    ParquetTables(options.output).replace(f"{options.name}_result", result_df).show()


def _list_expired_folders(options: argparse.Namespace) -> None:
    for folder in BatchTable(
        _get_session(options), options.table, StructType()
    ).expired_folders():
        print(folder)


def _list_queries(options: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _get_session(options: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(options.master)


def _show_risk_bands(scores: DataFrame) -> None:
    risk_band_summary(scores).drop("band_order").show()


def _open_sources(spark: SparkSession, options: argparse.Namespace) -> OrderSources:
    api_settings = ApiSettings(
        base_url=options.api_url,
        api_key=os.environ.get(API_KEY_ENV_VAR),
        from_date=options.api_from,
        to_date=options.api_to,
        page_size=options.api_page_size,
        require_complete=options.api_strict,
    )
    if options.api_url and not api_settings.enabled:
        log.warning("Not using the API, because %s is not set", API_KEY_ENV_VAR)
    return OrderSources.open(spark, options.input, api_settings)


def _store(options: argparse.Namespace) -> TableStore:
    return (
        CatalogTables(options.namespace)
        if options.namespace
        else ParquetTables(options.output)
    )
