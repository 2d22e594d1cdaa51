"""Command-line interface. Each command is a thin wrapper around one library call."""

import argparse
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mastwatch.config import MINUTE_WINDOWS, WindowConfig
from mastwatch.maintenance.backfill import (
    backfill,
    rebuild_from_bronze,
    replay_text_archive,
)
from mastwatch.maintenance.compaction import compact
from mastwatch.maintenance.erasure import erase_closed_accounts
from mastwatch.maintenance.redrive import redrive
from mastwatch.maintenance.retention import Retention
from mastwatch.plans.catalogue import GOLD_REPORTS, JOBS
from mastwatch.reports.layers import reconcile_deliveries
from mastwatch.session import build_session
from mastwatch.sinks.lake import KPI_LAYERS, LAYERS, OPTIONAL_LAYERS, Lake
from mastwatch.sources.messages import (
    max_files_within_row_limit,
    read_messages,
    stream_kafka,
    stream_messages,
)
from mastwatch.sources.text_archive import write_lines
from mastwatch.streaming.medallion import start_live_job
from mastwatch.streaming.runner import Runner, await_all

Options = argparse.Namespace

_SIDE_TABLES = ("quarantine", "late_events", "undecodable")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the command, defaulting to the active Spark session."""
    options = _build_parser().parse_args(argv, Options(spark=spark))
    options.command(options)


def _live(options: Options) -> None:
    """Stream messages into the lake, resuming from the last checkpoint."""
    messages = (
        _read_kafka_stream(options) if options.kafka else _read_file_stream(options)
    )
    runner = Runner(options.checkpoints or f"{options.lake}/checkpoints", options.every)
    layers = [*LAYERS, *(layer for layer in OPTIONAL_LAYERS if getattr(options, layer))]
    window_config = WindowConfig(delay_seconds=options.delay_seconds)
    lake = _open_lake(options, create=True)
    await_all(*start_live_job(messages, lake, runner, layers, windows=window_config))


def _read_kafka_stream(options: Options) -> DataFrame:
    if options.max_batch_bytes:
        raise ValueError("Kafka can limit a batch by rows, but not by bytes")
    rate_limit = (
        {"maxOffsetsPerTrigger": options.max_batch_rows}
        if options.max_batch_rows
        else {}
    )
    return stream_kafka(
        _spark(options), *options.kafka, dict(options.option) | rate_limit
    )


def _read_file_stream(options: Options) -> DataFrame:
    spark, rate_limit = _spark(options), {}
    if options.max_batch_bytes:
        rate_limit = {"maxBytesPerTrigger": options.max_batch_bytes}
    elif options.max_batch_rows and options.every:
        raise ValueError(
            "the rows of files yet to come are unknown; limit their bytes instead"
        )
    elif options.max_batch_rows:
        rate_limit = {
            "maxFilesPerTrigger": max_files_within_row_limit(
                spark, options.source, options.max_batch_rows
            )
        }
    return stream_messages(spark, options.source, dict(options.option) | rate_limit)


def _backfill(options: Options) -> None:
    """Overwrite publish date partitions from stored messages, or from Bronze by default."""
    lake = _open_lake(options, create=bool(options.source))
    date_range = options.first_date, options.last_date
    if options.source:
        dates = backfill(
            read_messages(_spark(options), options.source), lake, *date_range
        )
    else:
        dates = rebuild_from_bronze(lake, *date_range)
    print("replaced:", *dates)
    for layer in LAYERS:
        _print_retired_folders(lake[layer].purge())


def _import_text(options: Options) -> None:
    """Import a directory of text files, one message per line, into the Gold tables."""
    replay_text_archive(options.source, _open_lake(options, create=True))


def _export_text(options: Options) -> None:
    """Export archived messages as text files for tools that read raw lines."""
    bronze_df = _open_lake(options)["bronze"].read_dates(options.date)
    write_lines(bronze_df.filter("message IS NOT NULL"), "message", options.output)
    print(
        f"left out, as they are not text: {bronze_df.filter('undecoded IS NOT NULL').count()}"
    )


def _redrive(options: Options) -> None:
    """Reprocess messages quarantined only because of key casing or quoted numeric values."""
    lake = _open_lake(options)
    print(f"recovered: {redrive(lake).count()}")
    for layer in ("quarantine", *KPI_LAYERS):
        _print_retired_folders(lake[layer].purge())


def _expire(options: Options) -> None:
    """Replace expired Gold events with daily rollups per tower and show the long-term scorecard."""
    retention = Retention(_open_lake(options))
    retention.expire(options.kept_days)
    _print_retired_folders(retention.events.purge())
    _write_or_show(retention.scorecard(), options)


def _reconcile(options: Options) -> None:
    """Check that each archived delivery appears exactly once across Silver and the quarantine."""
    _write_or_show(reconcile_deliveries(_open_lake(options)), options)


def _compact(options: Options) -> None:
    """Compact small files in the lake's layers."""
    lake = _open_lake(options)
    for layer in options.layer or LAYERS:
        for row in compact(lake[layer], options.date).orderBy("publish_date").collect():
            print(
                f"{layer} {row.publish_date}: {row.files_before} -> {row.files_after} files"
            )
        _print_retired_folders(lake[layer].purge())


def _erase(options: Options) -> None:
    """Delete closed accounts' events from the Silver, Gold events and late events tables."""
    lake = _open_lake(options)
    subscribers = _spark(options).read.parquet(options.subscribers)
    for layer in [
        "gold_events",
        *(name for name in ("silver", "late_events") if name in lake),
    ]:
        erasure = erase_closed_accounts(lake[layer], subscribers)
        deleted_count = erasure.report.selectExpr(
            "coalesce(sum(rows_deleted), 0)"
        ).first()[0]
        print(f"{layer}: {deleted_count} rows deleted")
        _print_retired_folders(erasure.folders_to_delete)


def _sql(options: Options) -> None:
    """Run SQL over gold_events, gold_tower_kpi and gold_time_kpi."""
    _open_lake(options).register_snapshots(options.date)
    _write_or_show(_spark(options).sql(options.statement), options)


def _views(options: Options) -> None:
    """Print view DDL for querying the live Gold tables from any other Spark session."""
    for statement in _open_lake(options).view_definitions(
        temporary=not options.permanent
    ):
        print(f"{statement};")


def _report(options: Options) -> None:
    """Run a report over the lake's Gold events."""
    events = (
        _open_lake(options)["gold_events"].read_dates(options.date).drop("publish_date")
    )
    _write_or_show(GOLD_REPORTS[options.name](events), options)


def _run(options: Options) -> None:
    """Run a built-in job over a directory of input tables."""
    _write_or_show(JOBS[options.name](_spark(options), options.data), options)


def _jobs(_: Options) -> None:
    """List the built-in jobs."""
    for name, job in JOBS.items():
        print(f"{name:34}{job.__doc__.splitlines()[0]}")


def _spark(options: Options) -> SparkSession:
    return options.spark or SparkSession.getActiveSession() or build_session()


def _open_lake(options: Options, create: bool = False) -> Lake:
    return Lake(
        _spark(options),
        options.lake,
        locations=dict(options.location),
        silver_format=options.silver_format,
        keep_publish_time=options.keep_publish_time,
        create=create,
    )


def _write_or_show(df: DataFrame, options: Options) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=40)


def _print_retired_folders(folders: Sequence[str]) -> None:
    for folder in folders:
        print(f"retired, still to be removed from storage: {folder}")


def iso_date(text: str) -> str:
    """Normalize a date to the partition format. Invalid input raises instead of matching nothing."""
    return date.fromisoformat(text).isoformat()


def positive(text: str) -> int:
    """Parse a positive integer."""
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    lake_args = argparse.ArgumentParser(add_help=False)
    lake_args.add_argument(
        "--lake", required=True, help="the root folder of the layers"
    )
    lake_args.add_argument(
        "--location", nargs=2, action="append", default=[], metavar=("LAYER", "PATH")
    )
    lake_args.add_argument(
        "--silver-format", choices=("json", "parquet"), default="json"
    )
    lake_args.add_argument(
        "--keep-publish-time", action="store_true", help="in the Gold events"
    )
    date_args = argparse.ArgumentParser(add_help=False)
    date_args.add_argument(
        "--date", action="append", type=iso_date, help="by default every date"
    )
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="a new folder for the result; else a few rows are shown"
    )

    parser = argparse.ArgumentParser(
        prog="mastwatch", description="Mobile-network telemetry."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable[[Options], None], *parents: argparse.ArgumentParser
    ):
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    live_parser = add_command("live", _live, lake_args)
    source_group = live_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source", help="a folder in which Parquet files of messages arrive"
    )
    source_group.add_argument("--kafka", nargs=2, metavar=("SERVERS", "TOPIC"))
    live_parser.add_argument(
        "--checkpoints", help="where progress is kept; by default inside the lake"
    )
    live_parser.add_argument(
        "--every", help="such as '30 seconds'; without it, catch up and stop"
    )
    live_parser.add_argument(
        "--option", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    limit_group = live_parser.add_mutually_exclusive_group()
    limit_group.add_argument(
        "--max-batch-rows", type=positive, help="for Kafka or a backlog of files"
    )
    limit_group.add_argument(
        "--max-batch-bytes", type=positive, help="for files in publish order"
    )
    live_parser.add_argument(
        "--delay-seconds", type=int, default=MINUTE_WINDOWS.delay_seconds
    )
    live_parser.add_argument(
        "--quarantine", action="store_true", help="keep rejected messages too"
    )
    live_parser.add_argument(
        "--late-events", action="store_true", help="list what the KPIs drop as late"
    )
    live_parser.add_argument(
        "--bronze-text", action="store_true", help="archive as raw text files too"
    )

    backfill_parser = add_command("backfill", _backfill, lake_args)
    backfill_parser.add_argument("--source", help="Parquet files of messages")
    backfill_parser.add_argument("--first-date", type=date.fromisoformat)
    backfill_parser.add_argument("--last-date", type=date.fromisoformat)

    compact_parser = add_command("compact", _compact, lake_args, date_args)
    compact_parser.add_argument(
        "--layer", action="append", choices=(*LAYERS, *_SIDE_TABLES)
    )

    add_command("import-text", _import_text, lake_args).add_argument(
        "--source", required=True
    )
    add_command("export-text", _export_text, lake_args, date_args).add_argument(
        "--output", required=True
    )
    add_command("reconcile", _reconcile, lake_args, output_args)
    add_command("erase", _erase, lake_args).add_argument(
        "--subscribers", required=True, help="a Parquet table"
    )
    add_command("redrive", _redrive, lake_args)
    add_command("expire", _expire, lake_args, output_args).add_argument(
        "--kept-days", type=positive, default=7
    )
    add_command("views", _views, lake_args).add_argument(
        "--permanent", action="store_true", help="in a catalog"
    )
    add_command("sql", _sql, lake_args, date_args, output_args).add_argument(
        "statement"
    )
    add_command("report", _report, lake_args, date_args, output_args).add_argument(
        "name", choices=GOLD_REPORTS
    )

    run_parser = add_command("run", _run, output_args)
    run_parser.add_argument("name", choices=JOBS, metavar="JOB")
    run_parser.add_argument("--data", required=True, help="the folder of input tables")
    add_command("jobs", _jobs)
    return parser
