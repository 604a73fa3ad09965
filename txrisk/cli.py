"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date
from enum import Enum
from types import NoneType, UnionType

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from txrisk.plans import (
    experiments,
    features,
    interchange,
    loading,
    lookups,
    operations,
    profiles,
    selection,
    serving,
    training,
)
from txrisk.plans.site import Site
from txrisk.queries.catalog import describe_queries, run_query
from txrisk.session import build_session
from txrisk.sources.registry import create_registry
from txrisk.sources.topics import MessageSource, Topic, open_source, open_topic
from txrisk.streaming import payments, requests, service, vectors
from txrisk.streaming.running import await_all

JOBS = (
    operations.import_history,
    operations.run_day,
    operations.reload_days,
    operations.run_week,
    profiles.refresh_profiles,
    profiles.draw_incident_table,
    loading.pending_window,
    loading.load_payments,
    loading.label_batch,
    loading.land_batch,
    features.build_features,
    features.publish_scaler,
    features.publish_validation_set,
    features.quarantine_transactions,
    lookups.rebuild_lookups,
    lookups.merge_lookups,
    create_registry,
    training.train_model,
    training.train_request_model,
    training.promote_model,
    training.set_production,
    training.retrain,
    training.retrain_with_holdout,
    selection.tune_model,
    selection.rank_features,
    experiments.hold_out_last_days,
    experiments.baseline_experiment,
    experiments.backtest,
    experiments.evaluate_model,
    serving.check_requests,
    serving.score_requests,
    serving.score_history,
    serving.publish_vectors,
    vectors.score_vector_stream,
    requests.score_request_stream,
    requests.count_request_stream,
    payments.label_payment_stream,
    payments.track_customer_features,
    payments.track_terminal_features,
    service.serve_with_live_lookups,
    interchange.adopt_assets,
    interchange.import_transactions,
    interchange.import_validation_set,
    interchange.import_model,
    interchange.export_model,
    interchange.export_features,
    run_query,
)

# Option parsers by parameter type. Parameters of other types can only be set from Python.
_PARSERS = {
    str: str,
    int: int,
    float: float,
    Sequence[float]: lambda text: [float(number) for number in text.split(",")],
    date: date.fromisoformat,
    Topic: open_topic,
    MessageSource: open_source,
    Site: Site,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all jobs, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="txrisk", description="Card-fraud data and model jobs on Apache Spark."
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting; may repeat",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
            epilog=describe_queries() if job is run_query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        (param_type,) = set(typing.get_args(param_type)) - {NoneType}
    flag = f"--{parameter.name.replace('_', '-')}"
    if parameter.default is parameter.empty:
        option_kwargs = {"required": True}
    else:
        option_kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if param_type is bool:
        subparser.add_argument(flag, action="store_true")
    elif param_type in _PARSERS:
        subparser.add_argument(flag, type=_PARSERS[param_type], **option_kwargs)
    elif inspect.isclass(param_type) and issubclass(param_type, Enum):
        subparser.add_argument(
            flag, type=param_type, choices=list(param_type), **option_kwargs
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. A streaming job runs until stopped or, with ``--drain``, until all available input is processed."""
    options = vars(build_parser().parse_args(argv))
    job: Callable = options.pop("job")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("txrisk").setLevel(logging.INFO)

    spark = build_session(f"txrisk {job.__name__}", dict(options.pop("conf")))
    job_result = job(spark, **options)
    results = job_result if isinstance(job_result, tuple | list) else [job_result]
    await_all(*(result for result in results if isinstance(result, StreamingQuery)))
    for result in results:
        if not isinstance(result, DataFrame | StreamingQuery | NoneType):
            print(result)
