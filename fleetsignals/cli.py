"""The command line: list the jobs, run one, query the stages in SQL, or run the application live."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from fleetsignals.alerts.reader import FeedReader, read_alert_topics
from fleetsignals.application import AppConfig, Application
from fleetsignals.plans import (
    alerts,
    crashes,
    detection,
    fleet,
    health,
    ingest,
    learning,
    triage,
    tuning,
)
from fleetsignals.session import build_session
from fleetsignals.sources.paths import SharedPath
from fleetsignals.streaming.modes import Follow
from fleetsignals.streaming.replay import Replay
from fleetsignals.triage.agent import register_triage_agents
from fleetsignals.triage.hosted import get_session_model

JOB_MODULES = (
    ingest,
    detection,
    tuning,
    triage,
    alerts,
    crashes,
    health,
    fleet,
    learning,
)
STREAM_MODES = {
    "replay": Replay(),
    "in-place": Replay(in_place=True),
    "follow": Follow(),
    "once": Follow(once=True),
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the job modules, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = _parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    arguments.command(parser, arguments)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetsignals", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)

    run = subparsers.add_parser("run", help="run one job over stored tables")
    run.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run.add_argument(
        "--config",
        type=Path,
        help="JSON file whose rules, clock, model and Kafka cluster apply",
    )
    run.add_argument(
        "--mode",
        choices=STREAM_MODES,
        help="how a streaming job reads its input; replay by default",
    )
    run.add_argument(
        "--day",
        type=date.fromisoformat,
        help="the one UTC day that a daily job recomputes",
    )
    run.set_defaults(command=_run)

    sql = subparsers.add_parser(
        "sql", help="query telemetry, signals and alerts, and call the agents, by name"
    )
    sql.add_argument("statement")
    sql.set_defaults(command=_sql)

    for subparser in (run, sql):
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--work-dir",
            help="folder for tables and checkpoints; a second run resumes there",
        )
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet, instead of printing some rows",
        )

    live = subparsers.add_parser("live", help="run the application continuously")
    live.set_defaults(command=_live)

    subscribe = subparsers.add_parser(
        "subscribe", help="read the alert topics from the newest alert on"
    )
    subscribe.add_argument(
        "--reader",
        default="default",
        help="name under which the reader keeps its position",
    )
    subscribe.set_defaults(command=_subscribe)

    for subparser in (live, subscribe):
        subparser.add_argument(
            "config", type=Path, help="JSON file that configures the application"
        )
        subparser.add_argument(
            "--once", action="store_true", help="process what has arrived, then stop"
        )
    return parser


def _list(parser: argparse.ArgumentParser, arguments: argparse.Namespace) -> None:
    summaries = {
        name: inspect.getdoc(job).splitlines()[0].replace("``", "")
        for name, job in discover_jobs().items()
    }
    print(
        "".join(f"{name:<33}{summary}\n" for name, summary in summaries.items()), end=""
    )


def _run(parser: argparse.ArgumentParser, arguments: argparse.Namespace) -> None:
    job = discover_jobs()[arguments.job]
    parameters = inspect.signature(job).parameters
    cli_options = {
        "work_dir": arguments.work_dir,
        "day": arguments.day,
        "mode": STREAM_MODES.get(arguments.mode),
    }
    options = {name: value for name, value in cli_options.items() if value is not None}
    for name in options.keys() - parameters.keys():
        parser.error(f"{arguments.job} takes no --{name.replace('_', '-')}")
    if arguments.config is not None:
        config_options = _configured_options(
            _read_config(parser, arguments.config), parameters
        )
        if not config_options:
            parser.error(
                f"{arguments.config} changes nothing that {arguments.job} takes"
            )
        options = config_options | options
    _write_result(job(build_session(), arguments.data, **options), arguments.output)


def _sql(parser: argparse.ArgumentParser, arguments: argparse.Namespace) -> None:
    spark = build_session()
    fleet.stage_counts_hourly(spark, arguments.data, work_dir=arguments.work_dir)
    register_triage_agents(spark, get_session_model(spark))
    _write_result(spark.sql(arguments.statement), arguments.output)


def _live(parser: argparse.ArgumentParser, arguments: argparse.Namespace) -> None:
    config = _read_resumable_config(parser, arguments.config)
    Application(build_session(), config).pipeline.run(arguments.once)


def _subscribe(parser: argparse.ArgumentParser, arguments: argparse.Namespace) -> None:
    config = _read_resumable_config(parser, arguments.config)
    base_dir = SharedPath(build_session(), config.work_dir)
    reader = FeedReader(
        base_dir / "readers" / arguments.reader,
        read_alert_topics(config.topics(base_dir)),
    )
    print(f"Delivering alerts to {reader.feed.path.uri}")
    reader.next_run().run(arguments.once)


def _read_resumable_config(parser: argparse.ArgumentParser, path: Path) -> AppConfig:
    config = _read_config(parser, path)
    if config.work_dir is None:
        parser.error(f"{path} must set work_dir, from which a later start resumes")
    return config


def _read_config(parser: argparse.ArgumentParser, path: Path) -> AppConfig:
    try:
        return AppConfig.from_settings(json.loads(path.read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        parser.error(f"cannot use {path}: {error}")


def _configured_options(
    config: AppConfig, parameters: Mapping[str, inspect.Parameter]
) -> dict[str, object]:
    """Return the non-default ``config`` values that a job with the given parameters accepts."""
    defaults = AppConfig()
    overrides = {
        name: value
        for name, value in vars(config).items()
        if value != getattr(defaults, name)
    }
    for name in overrides.keys() & {"crash_rule", "engine_rule"}:
        if "rule" in parameters and isinstance(
            overrides[name], type(parameters["rule"].default)
        ):
            overrides["rule"] = overrides[name]
    return {
        name: value
        for name, value in {**overrides, "config": config}.items()
        if name in parameters
    }


def _write_result(result: DataFrame, output_path: str | None) -> None:
    if output_path is None:
        result.show(truncate=False)
    else:
        result.write.parquet(output_path)
