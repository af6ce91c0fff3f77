"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crestline.jobs import feed, ingest, learning, momentum, ten_stock, weekly
from crestline.queries import all_queries
from crestline.session import build_session
from crestline.streaming import alerts, cross_check, quotes, rollups, routing


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query against a data directory."""
    queries = all_queries()
    if name not in queries:
        raise ValueError(f"no query {name!r}; choose from {', '.join(sorted(queries))}")
    return queries[name](spark, data_dir)


JOBS = (
    query,
    ingest.scan_members,
    ingest.extract_pages,
    ingest.refresh_snapshot,
    ingest.update_snapshot_prices,
    ingest.track_company_attributes,
    ingest.publish_to_database,
    weekly.run_weekend,
    weekly.update_rank_history,
    weekly.update_weekly_list,
    weekly.replay_weekly_list,
    weekly.track_list_entries,
    weekly.track_list_flips,
    weekly.value_open_positions,
    weekly.run_data_tests,
    ten_stock.run_ten_stock_weekend,
    ten_stock.update_signals,
    ten_stock.replay_signals,
    momentum.list_by_rise_from_low,
    momentum.list_by_rise_per_volatility,
    momentum.rebalance_monthly,
    momentum.place_orders,
    momentum.clean_prices,
    momentum.merge_bar_updates,
    momentum.build_scores,
    momentum.refresh_scores,
    feed.export_feed,
    feed.run_extractor,
    feed.load_feed,
    feed.build_lists_from_feed,
    feed.sync_records,
    learning.learn_near_high_exits,
    learning.learn_forward_returns,
    learning.learn_styles,
    learning.learn_factors,
    learning.learn_bad_quotes,
    quotes.keep_latest_quotes,
    quotes.keep_live_list,
    quotes.archive_quotes,
    rollups.build_daily_bars,
    rollups.track_industry_breadth,
    rollups.track_sessions,
    alerts.alert_on_zone_crossings,
    alerts.alert_on_holding_exits,
    routing.route_messages,
    cross_check.cross_check_prices,
)


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [p for p in inspect.signature(job).parameters.values() if p.name != "spark"]


def _add_option(
    parser: argparse.ArgumentParser, name: str, type_hint: type, default: object
) -> None:
    value_type = (typing.get_args(type_hint) or (type_hint,))[0]
    option_kwargs = {"type": date.fromisoformat if value_type is date else value_type}
    if value_type is bool:
        option_kwargs = {"action": argparse.BooleanOptionalAction}
    flag = f"--{name.replace('_', '-')}"
    if default is inspect.Parameter.empty:
        parser.add_argument(flag, required=True, **option_kwargs)
    else:
        parser.add_argument(
            flag, default=default, help="default: %(default)s", **option_kwargs
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all jobs, expanding dataclass parameters into one option per field."""
    parser = argparse.ArgumentParser(
        prog="crestline", description="Stock momentum screening."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            if dataclasses.is_dataclass(config := parameter.default):
                for field in dataclasses.fields(config):
                    _add_option(
                        subparser, field.name, field.type, getattr(config, field.name)
                    )
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
        subparser.add_argument(
            "--save-to", help="write the result to this new Parquet folder"
        )
    return parser


def _build_job_arguments(job: Callable, options: dict) -> dict:
    arguments = {}
    for parameter in _get_job_parameters(job):
        if dataclasses.is_dataclass(config := parameter.default):
            fields = {
                field.name: options[field.name] for field in dataclasses.fields(config)
            }
            arguments[parameter.name] = dataclasses.replace(config, **fields)
        else:
            arguments[parameter.name] = options[parameter.name]
    return arguments


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and save or preview its result. Return exit code 1 if data tests fail."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("crestline").setLevel(logging.INFO)
    result = options["job"](
        build_session(), **_build_job_arguments(options["job"], options)
    )
    exit_code = 0
    if isinstance(result, weekly.DataTestReport):
        result, exit_code = result.summary, int(not result.passed)
    if options["save_to"]:
        result.write.parquet(options["save_to"])
    else:
        result.show(40, truncate=False)
    return exit_code
