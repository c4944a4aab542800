"""Run the market monitor, its maintenance jobs and the ready-made queries."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import replace
from datetime import UTC, date, datetime, time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickwright.config import ConfigError, load_monitor
from tickwright.functions.clock import DAY
from tickwright.jobs import backfill
from tickwright.jobs.archive_care import (
    ArchiveMismatch,
    DailyTotals,
    EventDayArchive,
    TieredArchive,
)
from tickwright.jobs.curation import CuratedArchive
from tickwright.jobs.screening import ScreenedMessages
from tickwright.operators.baselines import get_latest_window_start
from tickwright.operators.ticks import decode_messages, encode_ticks
from tickwright.plans.catalog import PLANS, get_plan_description
from tickwright.schemas import QUOTE_PAYLOAD
from tickwright.session import build_session
from tickwright.sources.console import PREVIEW_ROWS, preview
from tickwright.sources.dataset import TABLES, create_empty_df, table_path
from tickwright.sources.scratch import cleaned_up
from tickwright.sources.tables import Table
from tickwright.streaming.archives import read_bar_archive, read_tick_archive
from tickwright.streaming.monitor import Monitor
from tickwright.streaming.progress import ProgressLogger
from tickwright.streaming.sinks import CheckpointMismatch

Command = Callable[[SparkSession, Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Carry out one command line."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, plan in PLANS.items():
            print(f"{name:30} {get_plan_description(plan)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickwright").setLevel(logging.INFO)
    running = SparkSession.getActiveSession()
    with nullcontext(running) if running else build_session() as spark, cleaned_up(
        spark
    ):
        try:
            args.command(spark, args)
        except (AnalysisException, ArchiveMismatch, CheckpointMismatch) as error:
            raise SystemExit(f"tickwright: {str(error).splitlines()[0]}") from error


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic into the two archives, the summary table and the alert table."""
    spark.streams.addListener(ProgressLogger())
    if args.until == "close":
        args.site.run_session(spark)
    elif args.until == "caught-up":
        replace(args.site, settings=replace(args.site.settings, trigger=None)).run(
            spark
        )
    else:
        args.site.run(spark)


def status(spark: SparkSession, args: Namespace) -> None:
    """Count what each of the four sinks holds, and show the newest bars and alerts."""
    counts = args.site.sink_counts(spark).drop("symbol")
    counts.agg(*(F.sum(name).alias(name) for name in counts.columns)).fillna(0).show()
    for name, table in {"bars": args.site.summary, "alerts": args.site.alerts}.items():
        stored = table.read(spark)
        preview(
            f"Newest {name}",
            stored.filter(col("window_start") == get_latest_window_start(stored)),
        )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Send a Parquet table of ticks to the topic."""
    args.site.topic.publish(encode_ticks(spark.read.parquet(args.ticks)))


def screen(spark: SparkSession, args: Namespace) -> None:
    """Sort the messages that the topic holds into clean ticks and a quarantine."""
    ScreenedMessages(args.folder).screen(args.site.topic.read(spark))


def backfill_summary(spark: SparkSession, args: Namespace) -> None:
    """Rebuild bars from the tick archive and upsert them into the summary table."""
    ticks = _filter_archive_since(
        read_tick_archive(spark, args.site.tick_archive), "event_time", args.since
    )
    backfill.backfill_summary(ticks, args.site.summary, args.site.bar_width)


def restore_summary(spark: SparkSession, args: Namespace) -> None:
    """Add the archived bars that the summary table lacks."""
    bars = _filter_archive_since(
        read_bar_archive(spark, args.site.bar_archive), "bar_window.start", args.since
    )
    backfill.restore_summary(bars, args.site.summary)


def repair_summary(spark: SparkSession, args: Namespace) -> None:
    """Leave one row per symbol and minute in the summary table."""
    backfill.repair_summary(
        _read_table_since(spark, args.site.summary, args.since), args.site.summary
    )


def repair_alerts(spark: SparkSession, args: Namespace) -> None:
    """Leave one row per symbol, minute and type in the alert table."""
    backfill.repair_alerts(
        _read_table_since(spark, args.site.alerts, args.since), args.site.alerts
    )


def backfill_alerts(spark: SparkSession, args: Namespace) -> None:
    """Apply both rules to the bar archive and add the alerts that the alert table lacks."""
    history_start = args.since and args.since - args.site.rules.baseline_span
    bars = _filter_archive_since(
        read_bar_archive(spark, args.site.bar_archive),
        "bar_window.start",
        history_start,
    )
    backfill.backfill_alerts(bars, args.site.alerts, args.site.rules, args.since)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Copy the tick archive to a plain Parquet folder of compact partitions by event day."""
    EventDayArchive(args.folder).refile(
        read_tick_archive(spark, args.site.tick_archive)
    )


def curate(spark: SparkSession, args: Namespace) -> None:
    """Split the tick archive into clean ticks and a quarantine, and build clean bars."""
    ticks = read_tick_archive(spark, args.site.tick_archive)
    CuratedArchive(args.folder, args.site.rules).curate(ticks)


def retain(spark: SparkSession, args: Namespace) -> None:
    """Copy finished archive days to a folder that keeps recent days as ticks and older as bars.

    Prints the folders of expired ticks that earlier runs wrote, one per line, for removal.
    """
    archive = TieredArchive(args.folder)
    archive.load(_read_completed_days(spark, args.site))
    for folder in archive.expire(spark, args.keep_days):
        print(folder)


def daily_totals(spark: SparkSession, args: Namespace) -> None:
    """Add the finished archive days that are new to a folder of daily totals."""
    DailyTotals(args.folder, args.site.calendar).load(
        _read_completed_days(spark, args.site)
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Copy the topic and the four stores to a new data set, for the ready-made queries."""
    site = args.site
    stores = {
        "tick_messages": site.topic.read(spark),
        "tick_archive": read_tick_archive(spark, site.tick_archive),
        "bar_archive": read_bar_archive(spark, site.bar_archive),
        "stock_summary": site.summary.read(spark),
        "stock_alerts": site.alerts.read(spark),
        # The monitor never moves bars out of its summary table.
        "bar_history": create_empty_df(spark, TABLES["bar_history"]),
    }
    stores["feed_ticks"] = decode_messages(stores["tick_messages"], QUOTE_PAYLOAD)
    for name, rows in stores.items():
        rows.select(*TABLES[name].names).write.parquet(table_path(args.data_dir, name))


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a data set; print its first rows, or write them all."""
    result = PLANS[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(PREVIEW_ROWS, truncate=False)


def _filter_archive_since(
    archive: DataFrame, time_column: str, start: datetime | None
) -> DataFrame:
    """An archive's rows from ``start`` on; a fast clock may have filed some a day early."""
    if start is None:
        return archive
    filed_since = archive.filter(col("archive_date") >= start.date() - DAY)
    return filed_since.filter(col(time_column) >= start)


def _read_table_since(
    spark: SparkSession, table: Table, start: datetime | None
) -> DataFrame:
    return (
        table.read_between(spark, start, datetime.now(UTC))
        if start
        else table.read(spark)
    )


def _read_completed_days(spark: SparkSession, site: Monitor) -> DataFrame:
    today = datetime.now(UTC).date()
    return read_tick_archive(spark, site.tick_archive).filter(
        col("archive_date") < today
    )


def _site(path: str) -> Monitor:
    try:
        return load_monitor(path)
    except ConfigError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _midnight(day: str) -> datetime:
    return datetime.combine(date.fromisoformat(day), time(), UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickwright", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, needs_site: bool = True) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        about = command.__doc__
        options = commands.add_parser(name, help=about, description=about)
        options.set_defaults(command=command)
        if needs_site:
            options.add_argument("site", type=_site, help="the deployment's TOML file")
        return options

    add(monitor).add_argument(
        "--until",
        choices=("close", "caught-up", "stopped"),
        default="close",
        help="end at the session's close (default), at the end of the topic, or never",
    )
    add(status)
    add(publish).add_argument(
        "ticks", help="symbol, price, volume, [bid, ask,] timestamp_ms"
    )
    mending = (
        backfill_summary,
        restore_summary,
        repair_summary,
        backfill_alerts,
        repair_alerts,
    )
    for command in mending:
        add(command).add_argument(
            "--since", type=_midnight, help="first UTC day, as YYYY-MM-DD"
        )
    for command in (screen, compact, curate, daily_totals, retain):
        options = add(command)
        options.add_argument("folder", help="the folder that the job maintains")
        if command is retain:
            options.add_argument(
                "--keep-days", type=int, default=3, help="days kept as ticks"
            )

    add(export).add_argument("data_dir", help="a new folder for the data set")
    options = add(query, needs_site=False)
    options.add_argument(
        "name", choices=PLANS, metavar="name", help="one of `tickwright queries`"
    )
    options.add_argument("data_dir", help="the folder that holds the data set's tables")
    options.add_argument("--output", help="a new folder for the result, as Parquet")
    commands.add_parser("queries", help="List the ready-made queries.").set_defaults(
        command=None
    )
    return parser
