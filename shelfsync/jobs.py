"""Ready-to-run jobs: each takes a session and the folder holding the tables.

These are the entry points a scheduler or notebook calls. Every job reads
the catalog from ``root`` (one parquet dataset per table), runs with the
documented default parameters, and returns its result as a DataFrame.
Jobs that write files put them below the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsync.model import Catalog, default_since
from shelfsync.operators import (collection, estimates, feeds, history, holdings, identifiers,
                                 models, periods, quality, scope)
from shelfsync.plans import custom, replay, retained, sync
from shelfsync.streaming import history as streams
from shelfsync.session import scratch_path
from shelfsync.sources import catalog as sources
from shelfsync.sources import settings as settings_source

# Default parameters of the daily run.
RUN_DATE = dt.date(2024, 12, 31)
SINCE = default_since(RUN_DATE)  # 2024-12-29 00:00, two days before the run


def _catalog(spark: SparkSession, root: str) -> Catalog:
    return sources.load_catalog(spark, root)


# ---- identifiers -------------------------------------------------------------

def normalize_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """Valid shared-catalog numbers per title; malformed spellings are dropped."""
    return identifiers.normalize_identifiers(sources.read_table(spark, root, "bib_control_numbers"))


def canonical_identifier(spark: SparkSession, root: str) -> DataFrame:
    """The one number the ADD feed sends per title: its smallest valid number."""
    return identifiers.canonical_identifier(sources.read_table(spark, root, "bib_control_numbers"))


# ---- scope -------------------------------------------------------------------

def tenant_branches(spark: SparkSession, root: str) -> DataFrame:
    """Each member system's direct child branches, the units its feeds cover."""
    return scope.tenant_branches(sources.read_table(spark, root, "org_units"))


def scope_items(spark: SparkSession, root: str) -> DataFrame:
    """Items at a member's branch, tagged with the member that owns them."""
    return scope.scope_items(sources.read_table(spark, root, "item_records"),
                             sources.read_table(spark, root, "org_units"))


def _scoped(spark: SparkSession, root: str) -> DataFrame:
    return scope.scoped_items(sources.read_table(spark, root, "item_records"),
                              sources.read_table(spark, root, "org_units"))


def tenant_scope_changes(spark: SparkSession, root: str) -> DataFrame:
    """Items that moved to another member system since an earlier run."""
    return scope.tenant_scope_changes(*[
        sources.read_table(spark, root, name)
        for name in ("prior_items", "prior_org_units", "item_records", "org_units")])


# ---- ADD building blocks -------------------------------------------------------

def first_availability(spark: SparkSession, root: str) -> DataFrame:
    """Earliest availability of each title at each member, over all its copies."""
    return holdings.first_availability(_scoped(spark, root))


def recent_lost_flag(spark: SparkSession, root: str) -> DataFrame:
    """Per item: did it leave a lost, missing or withdrawn status since the date."""
    return holdings.recent_lost_flag(sources.read_table(spark, root, "item_history"), SINCE)


def history_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct status-change entries per item."""
    return holdings.history_count(sources.read_table(spark, root, "item_history"))


def eligible_items(spark: SparkSession, root: str) -> DataFrame:
    """Copies that may trigger an ADD: not loans, with a final record."""
    return holdings.eligible_items(_scoped(spark, root))


def new_title_items(spark: SparkSession, root: str) -> DataFrame:
    """A member's first copies of a title that became available since the date."""
    scoped = _scoped(spark, root)
    return holdings.new_title_items(scoped, holdings.first_availability(scoped), SINCE)


def recovered_items(spark: SparkSession, root: str) -> DataFrame:
    """Circulating copies that came back from lost, missing or withdrawn since the date."""
    history = sources.read_table(spark, root, "item_history")
    return holdings.recovered_items(_scoped(spark, root),
                                    holdings.recently_lost_items(history, SINCE))


def add_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Titles the ADD feed reports per member, before numbers are attached."""
    return feeds.add_titles(feeds.FeedInputs(_catalog(spark, root), SINCE))


# ---- DELETE building blocks ------------------------------------------------------

def mark_terminal(spark: SparkSession, root: str) -> DataFrame:
    """Whether each item's current status is terminal."""
    return holdings.mark_terminal(sources.read_table(spark, root, "item_records"))


def deleted_status_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The record status id named Deleted."""
    return holdings.deleted_status_lookup(spark, sources.read_table(spark, root, "record_statuses"))


def _rollup(spark: SparkSession, root: str, since=SINCE) -> DataFrame:
    statuses = sources.read_table(spark, root, "record_statuses")
    return holdings.title_holding_rollup(_scoped(spark, root), since,
                                         holdings.deleted_status_column(statuses))


def title_holding_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Active, recently deleted, terminal and total copies per member and title."""
    return _rollup(spark, root)


def delete_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Titles the DELETE feed reports per member, before numbers are attached."""
    return holdings.delete_candidates(_rollup(spark, root))


def repeated_terminal_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Titles resent by every DELETE run only because all copies are terminal."""
    return holdings.repeated_terminal_deletes(_rollup(spark, root))


# ---- feeds -----------------------------------------------------------------------

def add_feed(spark: SparkSession, root: str) -> DataFrame:
    """The ADD feed of every member since the default date."""
    return feeds.add_feed(_catalog(spark, root), SINCE)


def delete_feed(spark: SparkSession, root: str) -> DataFrame:
    """The DELETE feed of every member since the default date."""
    return feeds.delete_feed(_catalog(spark, root), SINCE)


def feed_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Numbers a member would both add and delete in one run."""
    return feeds.feed_overlap(_catalog(spark, root), SINCE)


# ---- tenants, files and the run ---------------------------------------------------

def _settings(spark: SparkSession, root: str) -> DataFrame:
    return sources.read_table(spark, root, "member_settings")


def load_tenants(spark: SparkSession, root: str) -> DataFrame:
    """Valid member settings as typed tenants, credentials reduced to a flag."""
    return settings_source.load_tenants(_settings(spark, root))


def tenant_operations(spark: SparkSession, root: str) -> DataFrame:
    """Each tenant's enabled feeds with the collection they are filed under."""
    return sync.tenant_operations(settings_source.load_tenants(_settings(spark, root)))


def file_names(spark: SparkSession, root: str) -> DataFrame:
    """File name and remote destination of every enabled feed."""
    names = sync.file_names(settings_source.load_tenants(_settings(spark, root)), RUN_DATE)
    sync.check_unique_file_names(names)
    return names


def feed_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per enabled feed, zero included."""
    cat = _catalog(spark, root)
    tenants = settings_source.load_tenants(cat.member_settings)
    return sync.feed_row_counts(tenants, feeds.sync_feeds(cat, SINCE))


def delivery_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Per feed file: rows, destination and whether it is ready to deliver."""
    cat = _catalog(spark, root)
    tenants = settings_source.load_tenants(cat.member_settings)
    return sync.delivery_manifest(tenants, feeds.sync_feeds(cat, SINCE), RUN_DATE)


def consortium_sync(spark: SparkSession, root: str) -> DataFrame:
    """The daily run: writes every feed file and the manifest; returns the manifest."""
    result = sync.consortium_sync(spark, _catalog(spark, root), SINCE, RUN_DATE,
                                  scratch_path(spark, "feeds"))
    return result.manifest


def feed_files(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every feed file the daily run writes."""
    result = sync.consortium_sync(spark, _catalog(spark, root), SINCE, RUN_DATE,
                                  scratch_path(spark, "feeds"))
    return result.lines


def initial_sync(spark: SparkSession, root: str, tenant_id: int = 2,
                 since: str = "2005-01-01 00:00") -> DataFrame:
    """Onboarding run for one member from an early date; returns its manifest."""
    result = sync.initial_sync(spark, _catalog(spark, root), tenant_id, since, RUN_DATE,
                               scratch_path(spark, "onboarding"))
    return result.manifest


def scheduled_sync(spark: SparkSession, root: str,
                   run_at: str = "2024-12-31 06:30") -> DataFrame:
    """The run a scheduler starts: derives since from the run time."""
    result, since = sync.scheduled_sync(spark, _catalog(spark, root), run_at,
                                        scratch_path(spark, "scheduled"))
    return result.manifest.select(
        "tenant_id", "operation",
        F.lit(since.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz").alias("since_at"),
        "file_name", "destination_path", "row_count", "status")


def reject_report(spark: SparkSession, root: str) -> DataFrame:
    """Settings entries and prefixed control numbers that were skipped, with reasons."""
    return sync.reject_report(_settings(spark, root),
                              sources.read_table(spark, root, "bib_control_numbers"))


# ---- history reports ------------------------------------------------------------

def _history(spark: SparkSession, root: str) -> DataFrame:
    return sources.read_table(spark, root, "item_history")


def dedupe_history(spark: SparkSession, root: str) -> DataFrame:
    """The status history with repeated entries removed."""
    return history.dedupe_history(_history(spark, root))


def status_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Status transitions per month."""
    return history.status_transition_counts(_history(spark, root))


def status_as_of(spark: SparkSession, root: str,
                 moment: str = "2024-06-30 23:59:59") -> DataFrame:
    """Each item's status at a past moment, rebuilt from its history."""
    return history.status_as_of(_history(spark, root), moment)


def status_history_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Items whose current status disagrees with their last history entry."""
    return history.status_history_mismatch(sources.read_table(spark, root, "item_records"),
                                           _history(spark, root))


def lost_recovery_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Items that came back from a lost status more than once."""
    return history.lost_recovery_cycles(_history(spark, root))


def top_branches_by_activity(spark: SparkSession, root: str) -> DataFrame:
    """The five busiest locations each month."""
    return history.top_branches_by_activity(_history(spark, root), k=5)


def late_history_rows(spark: SparkSession, root: str) -> DataFrame:
    """History entries that arrived more than a day late, per day of change."""
    return history.late_history_rows(_history(spark, root))


def missed_by_lookback(spark: SparkSession, root: str) -> DataFrame:
    """Recoveries a daily run with a two-day look-back never sees."""
    return history.missed_by_lookback(_history(spark, root))


# ---- collection reports ---------------------------------------------------------

def _held(spark: SparkSession, root: str) -> DataFrame:
    return collection.held_titles(_scoped(spark, root),
                                  sources.read_table(spark, root, "bib_records"))


def dormant_items(spark: SparkSession, root: str, cutoff: str = "2023-01-01") -> DataFrame:
    """Active copies not checked out since a cutoff: weeding candidates."""
    return collection.dormant_items(_scoped(spark, root), _history(spark, root), cutoff)


def item_lifecycle_durations(spark: SparkSession, root: str) -> DataFrame:
    """How long copies stay before deletion, per member."""
    return collection.item_lifecycle_durations(_scoped(spark, root))


def recovery_rate_by_tenant(spark: SparkSession, root: str) -> DataFrame:
    """Share of ever-lost items that came back, per member."""
    return collection.recovery_rate_by_tenant(_scoped(spark, root), _history(spark, root))


def full_holdings_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Every number each member holds now, for a full re-registration."""
    return collection.full_holdings_snapshot(
        _scoped(spark, root), sources.read_table(spark, root, "bib_records"),
        sources.read_table(spark, root, "bib_control_numbers"))


def tenant_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Titles each pair of members both hold."""
    return collection.tenant_overlap(_held(spark, root))


def unique_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Titles held by exactly one member: the last copies."""
    return collection.unique_holdings(_scoped(spark, root),
                                      sources.read_table(spark, root, "bib_records"))


def collection_profile(spark: SparkSession, root: str) -> DataFrame:
    """Collection size and state per member and material type."""
    return collection.collection_profile(_scoped(spark, root))


def top_titles_by_copies(spark: SparkSession, root: str) -> DataFrame:
    """Each member's ten titles with the most active copies."""
    return collection.top_titles_by_copies(_scoped(spark, root), k=10)


def acquisitions_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Titles newly acquired per member and month."""
    return collection.acquisitions_by_month(holdings.first_availability(_scoped(spark, root)))


def withdrawals_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Copies and titles deleted per member and month."""
    return collection.withdrawals_by_month(_scoped(spark, root))


def unmatched_titles(spark: SparkSession, root: str) -> DataFrame:
    """Held titles that can never be reported for lack of a valid number."""
    return collection.unmatched_titles(_rollup(spark, root),
                                       sources.read_table(spark, root, "bib_control_numbers"))


def excluded_subunit_items(spark: SparkSession, root: str) -> DataFrame:
    """Items no feed can see because of where they are assigned, with the reason."""
    return scope.excluded_subunit_items(sources.read_table(spark, root, "item_records"),
                                        sources.read_table(spark, root, "org_units"))


def org_descendants(spark: SparkSession, root: str) -> DataFrame:
    """Every ancestor and descendant pair of the organization tree."""
    return scope.org_descendants(sources.read_table(spark, root, "org_units"))


def title_holding_periods(spark: SparkSession, root: str) -> DataFrame:
    """When each member held each title, from the status history of its copies."""
    return periods.title_holding_periods(_scoped(spark, root), _history(spark, root))


# ---- identifier and catalog quality -----------------------------------------------

def _numbers(spark: SparkSession, root: str) -> DataFrame:
    return sources.read_table(spark, root, "bib_control_numbers")


def identifier_format_profile(spark: SparkSession, root: str) -> DataFrame:
    """How control numbers are spelled: valid, malformed, other, null."""
    return identifiers.identifier_format_profile(_numbers(spark, root))


def shared_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """Numbers carried by more than one title."""
    return identifiers.shared_identifiers(_numbers(spark, root))


def identifier_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Numbers written in several raw spellings."""
    return identifiers.identifier_spelling_variants(_numbers(spark, root))


def identifier_repairs(spark: SparkSession, root: str) -> DataFrame:
    """Corrected numbers for malformed ones, and how many members they would serve."""
    return identifiers.identifier_repairs(_numbers(spark, root), _held(spark, root))


def bib_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Titles linked through shared numbers: candidate duplicates."""
    return identifiers.bib_clusters(_numbers(spark, root))


def catalog_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Broken references that silently remove rows from the feeds."""
    return quality.catalog_integrity_report(_catalog(spark, root))


def active_items_on_deleted_titles(spark: SparkSession, root: str) -> DataFrame:
    """Live copies attached to a deleted title record."""
    return quality.active_items_on_deleted_titles(
        sources.read_table(spark, root, "item_records"),
        sources.read_table(spark, root, "bib_records"))


def item_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null counts per column of the item table."""
    return quality.item_null_profile(sources.read_table(spark, root, "item_records"))


def duplicate_barcodes(spark: SparkSession, root: str) -> DataFrame:
    """Barcodes carried by more than one item."""
    return quality.duplicate_barcodes(sources.read_table(spark, root, "item_records"))


def duplicate_title_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Title records equal after folding case, width and spacing."""
    return quality.duplicate_title_candidates(sources.read_table(spark, root, "bib_records"))


def land_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Lands the catalog tables: distinct rows kept, null keys set aside, counts returned."""
    return sources.land_catalog(spark, root, scratch_path(spark, "landed"))


# ---- estimates ---------------------------------------------------------------------

def approx_distinct_titles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct titles per member."""
    return estimates.approx_distinct_titles(_scoped(spark, root))


def approx_tenant_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Overlap (Jaccard index) of held titles between members."""
    return estimates.approx_tenant_similarity(_held(spark, root))


def approx_item_age_quantiles(spark: SparkSession, root: str,
                              run_date: str = "2025-01-01") -> DataFrame:
    """Median and 90th percentile age of active copies per member."""
    return estimates.approx_item_age_quantiles(_scoped(spark, root), run_date)


def approx_daily_distinct_items(spark: SparkSession, root: str) -> DataFrame:
    """Distinct items changed per day."""
    return estimates.approx_daily_distinct_items(_history(spark, root))


def feed_audit_sample(spark: SparkSession, root: str, k: int = 25, seed: int = 7) -> DataFrame:
    """A repeatable random sample of each member's ADD feed for spot checks."""
    return estimates.feed_audit_sample(feeds.add_feed(_catalog(spark, root), SINCE), k, seed)


# ---- replays over many run dates ----------------------------------------------------

BACKFILL_FIRST, BACKFILL_LAST = dt.date(2024, 12, 1), dt.date(2024, 12, 31)


def backfill_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Feed sizes of every daily run in a date range, from one pass."""
    cat = _catalog(spark, root)
    return replay.backfill_feeds(cat, settings_source.load_tenants(cat.member_settings),
                                 BACKFILL_FIRST, BACKFILL_LAST)


def lookback_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Feed sizes under a two-day and a seven-day look-back."""
    return replay.lookback_comparison(_catalog(spark, root), RUN_DATE)


def feed_delta(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows that changed between two runs."""
    return replay.feed_delta(_catalog(spark, root), dt.date(2024, 12, 30), RUN_DATE)


def registered_holdings_merge(spark: SparkSession, root: str) -> DataFrame:
    """The numbers registered after applying a range of daily runs in order."""
    return replay.registered_holdings_merge(spark, _catalog(spark, root), BACKFILL_FIRST,
                                            BACKFILL_LAST, scratch_path(spark, "registered"))


def holdings_drift(spark: SparkSession, root: str) -> DataFrame:
    """Differences between registered numbers and what members hold now."""
    cat = _catalog(spark, root)
    registered = replay.registered_holdings_merge(spark, cat, BACKFILL_FIRST, BACKFILL_LAST,
                                                  scratch_path(spark, "registered"))
    snapshot = collection.full_holdings_snapshot(
        scope.scoped_items(cat.item_records, cat.org_units), cat.bib_records,
        cat.bib_control_numbers)
    return replay.holdings_drift(registered, snapshot)


def retained_items_merge(spark: SparkSession, root: str) -> DataFrame:
    """The retained items after merging today's extract; purged copies stay as deleted."""
    return retained.merge_into_store(
        spark, scratch_path(spark, "retained"), sources.read_table(spark, root, "item_records"),
        RUN_DATE, first=sources.read_table(spark, root, "prior_items"))


def holdings_corrections(spark: SparkSession, root: str,
                         since: str = "2024-12-01 00:00") -> DataFrame:
    """Numbers members gained or lost since an earlier run that no feed has reported."""
    cat = _catalog(spark, root)
    prior = scope.scoped_items(sources.read_table(spark, root, "prior_items"),
                               sources.read_table(spark, root, "prior_org_units"))
    before, now = (collection.full_holdings_snapshot(items, cat.bib_records, cat.bib_control_numbers)
                   for items in (prior, scope.scoped_items(cat.item_records, cat.org_units)))
    return replay.holdings_corrections(before, now, feeds.add_feed(cat, since),
                                       feeds.delete_feed(cat, since))


# ---- streams -------------------------------------------------------------------------

# A stream job continues in the ``folder`` of an earlier call; without one it starts anew.

def _stream_source(root: str) -> str:
    # A glob, so the stream reads the table whether it is one file or a folder.
    return sources.table_path(root, "item_history") + "*"


def stream_history_landing(spark: SparkSession, root: str,
                           folder: str | None = None) -> DataFrame:
    """Lands the history as a stream, each entry once across restarts."""
    base = folder or scratch_path(spark, "history-landing")
    streams.land_history(streams.history_stream(spark, _stream_source(root)),
                         f"{base}/table", f"{base}/checkpoint")
    return streams.landed_history(spark, f"{base}/table")


def stream_recovery_events(spark: SparkSession, root: str,
                           folder: str | None = None) -> DataFrame:
    """Items leaving a lost status since the date, maintained as history streams in."""
    base = folder or scratch_path(spark, "recovery-events")
    streams.maintain_recovery_events(streams.history_stream(spark, _stream_source(root)),
                                     SINCE, f"{base}/table", f"{base}/checkpoint")
    return streams.recovery_events(spark, f"{base}/table") \
        .select("item_id", "first_event_at", "events")


def stream_history_windows(spark: SparkSession, root: str,
                           folder: str | None = None) -> DataFrame:
    """Daily activity per location, maintained as history streams in."""
    base = folder or scratch_path(spark, "history-windows")
    streams.maintain_history_windows(streams.history_stream(spark, _stream_source(root)),
                                     f"{base}/table", f"{base}/checkpoint")
    return streams.history_windows(spark, f"{base}/table")


def stream_terminal_transitions(spark: SparkSession, root: str,
                                folder: str | None = None) -> DataFrame:
    """Copies entering a terminal status per member and day, streamed."""
    base = folder or scratch_path(spark, "terminal-transitions")
    streams.maintain_terminal_transitions(streams.history_stream(spark, _stream_source(root)),
                                          _scoped(spark, root), f"{base}/table",
                                          f"{base}/checkpoint")
    return streams.terminal_transitions(spark, f"{base}/table")


# ---- replaceable feed query ------------------------------------------------------------

def custom_feed_query(spark: SparkSession, root: str, tenant_id: int = 2) -> DataFrame:
    """The shipped Spark SQL feed query for one tenant, exported as a CSV file."""
    return custom.export_feed_query(spark, _catalog(spark, root),
                                    custom.DEFAULT_QUERY.read_text(encoding="utf-8"),
                                    tenant_id, SINCE, scratch_path(spark, "custom-feed"),
                                    f"custom.{tenant_id}.{RUN_DATE:%Y%m%d}.csv")


# ---- outlooks ---------------------------------------------------------------------------

def loss_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Risk that each active copy goes lost, missing or withdrawn within a year."""
    return models.loss_risk_scores(_scoped(spark, root), _history(spark, root), RUN_DATE)


def loss_risk_model_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Loss risks as scored at the start of 2024, beside what the year brought."""
    return models.loss_risk_evaluation(_scoped(spark, root), _history(spark, root),
                                       "2024-01-01", "2025-01-01")


def loss_risk_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How well those scores rank lost copies, beside ranking the newest highest."""
    return models.loss_risk_accuracy(loss_risk_model_evaluation(spark, root), _scoped(spark, root))


def _delete_volumes(spark: SparkSession, root: str) -> DataFrame:
    return models.delete_volumes(_scoped(spark, root), _rollup(spark, root), _history(spark, root),
                                 _numbers(spark, root))


def withdrawal_forecast(spark: SparkSession, root: str) -> DataFrame:
    """DELETE rows to expect per member in each of the three months after the run."""
    return models.withdrawal_forecast(_delete_volumes(spark, root),
                                      sources.read_table(spark, root, "org_units"), "2024-12-01")


def withdrawal_forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Monthly DELETE rows of 2024 beside forecasts that saw only earlier months."""
    return models.forecast_backtest(_delete_volumes(spark, root),
                                    sources.read_table(spark, root, "org_units"),
                                    "2024-01-01", "2024-12-01")


def withdrawal_forecast_errors(spark: SparkSession, root: str) -> DataFrame:
    """Total absolute error of those forecasts, and of repeating the month before."""
    return models.forecast_errors(withdrawal_forecast_backtest(spark, root))


# ---- feed risks and the since-free feed form -----------------------------------------

def delete_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """DELETE rows whose number another actively held title also carries."""
    return feeds.delete_conflicts(_catalog(spark, root), SINCE)


def feed_horizons(spark: SparkSession, root: str) -> DataFrame:
    """Per feed row, the latest since at which it is listed (exact from 2024-12-01)."""
    return feeds.feed_horizons(_catalog(spark, root), dt.datetime(2024, 12, 1))
