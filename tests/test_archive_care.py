"""Tests for the on-disk output of the compaction, retention and curation jobs."""

import shutil
from collections import Counter

import pytest

from tests.builders import at, make_df, make_tick
from tests.comparison import assert_rows, collect_sorted_rows
from tickwright import schemas
from tickwright.functions.clock import DAY
from tickwright.jobs.archive_care import ArchiveMismatch, EventDayArchive, TieredArchive
from tickwright.jobs.curation import CuratedArchive
from tickwright.sources.dataset import read_table


def make_archived_tick(
    day: int,
    symbol: str | None = "A",
    second: int = 0,
    days_late: int = 0,
    **tick_kwargs
) -> tuple:
    event_time = at(seconds=second) + day * DAY
    return (
        *make_tick(symbol, event_time, **tick_kwargs),
        (event_time + days_late * DAY).date(),
    )


@pytest.fixture
def ticks(spark):
    return lambda rows: make_df(spark, schemas.ARCHIVED_TICK, rows)


def test_repeated_compaction_writes_each_row_exactly_once(spark, ticks, tmp_path):
    (tmp_path / "_notes.txt").write_text("not the job's")
    initial_rows = [
        make_archived_tick(0),
        make_archived_tick(0),
        make_archived_tick(1),
        (*make_tick(None, None), at().date()),
    ]
    all_rows = [
        *initial_rows,
        make_archived_tick(1),
        make_archived_tick(0, days_late=2),
        make_archived_tick(2),
    ]
    for rows, n_files in [
        (initial_rows, 3),
        (initial_rows, 3),
        (all_rows, 6),
        (all_rows, 6),
    ]:
        EventDayArchive(str(tmp_path)).refile(ticks(rows))
        assert_rows(spark.read.parquet(str(tmp_path)).drop("event_date"), rows)
        assert len(list(tmp_path.glob("event_date=*/*.parquet"))) == n_files
    assert (tmp_path / "_notes.txt").exists()


def test_compaction_rejects_target_with_mismatched_ticks(spark, ticks, tmp_path):
    archive = EventDayArchive(str(tmp_path / "by_day"))
    archive.refile(ticks([make_archived_tick(0)]))
    with pytest.raises(ArchiveMismatch):
        archive.refile(ticks([make_archived_tick(1)]))
    assert_rows(archive.read(spark).drop("event_date"), [make_archived_tick(0)])


def test_retention_deletes_own_expired_ticks_and_reports_those_from_earlier_runs(
    spark, ticks, tmp_path
):
    def run_retention(days: int) -> list[str]:
        archive = TieredArchive(str(tmp_path))
        archive.load(ticks([make_archived_tick(day) for day in range(days)]))
        return archive.expire(spark, keep_days=2)

    def read_stored_ticks() -> list[tuple]:
        return collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "ticks")), *schemas.ARCHIVED_TICK.names
        )

    assert run_retention(days=3) == [] and read_stored_ticks() == [
        make_archived_tick(1),
        make_archived_tick(2),
    ]
    (tmp_path / "ticks" / "_notes.txt").write_text("not the job's")
    assert run_retention(days=6) == run_retention(days=6) != []
    tiers = collect_sorted_rows(
        TieredArchive(str(tmp_path)).holdings(spark), "tier", "tick_count"
    )
    assert tiers == [("bars", 1)] * 4 + [("ticks", 1)] * 2
    for expired_dir in run_retention(days=6):
        shutil.rmtree(expired_dir)
    assert (
        read_stored_ticks() == [make_archived_tick(4), make_archived_tick(5)]
        and (tmp_path / "ticks" / "_notes.txt").exists()
    )


def test_expiring_day_with_only_null_event_times_produces_no_bars(
    spark, ticks, tmp_path
):
    archive = TieredArchive(str(tmp_path))
    archive.load(ticks([(*make_tick("A", None), at().date()), make_archived_tick(3)]))
    assert archive.expire(spark) == []
    assert collect_sorted_rows(archive.holdings(spark), "tier", "tick_count") == [
        ("ticks", 1)
    ]


def test_curation_routes_rows_to_clean_or_quarantine_with_reason(
    spark, ticks, tmp_path
):
    clean_rows = [
        make_archived_tick(0, "AB", 0),
        make_archived_tick(0, "AB", 1, price=120.0),
        make_archived_tick(0, "Éé", days_late=7),
    ]
    raw_rows = [
        clean_rows[0],
        make_archived_tick(0, " ａb", 1, price=120.0),
        make_archived_tick(0, "Éé", days_late=7),
    ]
    rejected_rows = [
        (*make_archived_tick(0, "ab", 0), "repeat"),
        (*make_archived_tick(0, "AB", 2, price=50.0), "stray"),
        (*make_archived_tick(0, "AB", 2, price=50.0), "repeat"),
        (*make_archived_tick(0, "AB", 0, days_late=8), "invalid"),
        (*make_archived_tick(0, " "), "invalid"),
        (*make_archived_tick(0, "AB", volume=None), "invalid"),
    ]
    archive = CuratedArchive(str(tmp_path))
    archive.curate(ticks([make_archived_tick(5, "REPLACED")]))
    archive.curate(ticks(raw_rows + [row[:-1] for row in rejected_rows]))
    assert_rows(archive.clean(spark), clean_rows)
    assert_rows(archive.quarantine(spark), rejected_rows)
    counts = collect_sorted_rows(
        archive.bars(spark), "symbol", "tick_count", "repeat_count", "stray_count"
    )
    assert counts == [("AB", 2, 2, 1), ("Éé", 1, 0, 0)]


def test_repeated_curation_stores_each_input_row_exactly_once(
    spark, awkward_data, tmp_path
):
    source_df = read_table(spark, awkward_data, "tick_archive")
    for _ in range(2):
        CuratedArchive(str(tmp_path)).curate(source_df)
    columns = source_df.columns[1:]
    stored_df = spark.read.parquet(str(tmp_path / "ticks"))
    assert Counter(collect_sorted_rows(stored_df, *columns)) == Counter(
        collect_sorted_rows(source_df, *columns)
    )
