"""Data model: the catalog tables, the status vocabulary and run dates."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class StatusPolicy:
    """Status codes that decide what a library holds.

    The three item sets differ on purpose: an item returning from a
    claimed or non-circulating status is not a recovery, but those
    statuses still count as no longer held.
    """

    # Item statuses of copies in normal circulation.
    circulating: tuple[int, ...] = (1, 2, 3, 4, 5, 6)
    # Lost (7), missing (10) and withdrawn (11): leaving one is a recovery.
    lost: tuple[int, ...] = (7, 10, 11)
    # Lost, claim returned, claim never had, missing, withdrawn,
    # unavailable, non-circulating, claim missing parts.
    terminal: tuple[int, ...] = (7, 8, 9, 10, 11, 16, 20, 21)
    # Record status of a finished (final) item record.
    final_record_status: int = 1
    # Record status name that marks a deleted item record.
    deleted_status_name: str = "Deleted"
    # Record status id of deleted records, for reports that do not look it up.
    deleted_record_status: int = 4
    # Item status of a checked-out copy.
    checked_out_status: int = 2
    # Whether the ADD feed accepts only the exact prefix spelling '(OCoLC)'
    # (a case-sensitive catalog); the DELETE feed always ignores case.
    add_prefix_case_sensitive: bool = False

    def is_terminal(self, status: Column) -> Column:
        """True for a terminal status, false otherwise, including null."""
        return F.coalesce(status.isin(list(self.terminal)), F.lit(False))

    def is_active(self, status: Column, record_status: Column) -> Column:
        """A live copy: a non-deleted record whose status is not terminal."""
        return (record_status.isNotNull()
                & (record_status != F.lit(self.deleted_record_status))
                & ~self.is_terminal(status))


DEFAULT_POLICY = StatusPolicy()


@dataclass
class Catalog:
    """The raw catalog tables a sync reads."""

    org_units: DataFrame
    item_statuses: DataFrame
    record_statuses: DataFrame
    bib_records: DataFrame
    bib_control_numbers: DataFrame
    item_records: DataFrame
    item_history: DataFrame
    member_settings: DataFrame | None = None
    extra: dict[str, DataFrame] = field(default_factory=dict)


def to_datetime(value: dt.datetime | dt.date | str) -> dt.datetime:
    """Parse a run parameter given as a datetime, date or ISO text."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value).strip().replace("T", " ")
    for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M",
                "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            continue
    raise ValueError(f"not a date or timestamp: {value!r}")


def to_date(value: dt.datetime | dt.date | str) -> dt.date:
    return to_datetime(value).date()


def ts_lit(value: dt.datetime | dt.date | str) -> Column:
    """A zone-less timestamp literal, comparable with the catalog's columns."""
    moment = to_datetime(value)
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_lit(value: dt.datetime | dt.date | str) -> Column:
    return F.lit(to_date(value).isoformat()).cast("date")


def default_since(run_date: dt.datetime | dt.date | str, lookback_days: int = 2) -> dt.datetime:
    """Midnight at the start of the run date, minus the look-back."""
    day = to_date(run_date) - dt.timedelta(days=lookback_days)
    return dt.datetime(day.year, day.month, day.day)


def run_stamp(run_date: dt.datetime | dt.date | str) -> str:
    """The run date as it appears in feed file names."""
    return to_date(run_date).strftime("%Y%m%d")
