"""Learned and fitted outlooks: which copies may go missing, and how many DELETE rows to expect.

Both come with an evaluation on months that the model has not seen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsync.functions.aggregates import distinct_counts, running_sum
from shelfsync.model import DEFAULT_POLICY, StatusPolicy, date_lit, to_date, to_datetime, ts_lit
from shelfsync.operators.history import status_as_of
from shelfsync.operators.identifiers import normalize_identifiers
from shelfsync.operators.scope import member_systems
from shelfsync.session import reliable_checkpoint

DAY_MICROS = 86_400 * 1_000_000
# Steps of a copy's age in days and of its status changes. New copies are lost most
# often, and the risk falls in no simple line, so each step is a feature of its own.
AGE_STEPS = (30, 60, 90, 180, 270, 365, 545, 730, 1095, 1460, 1825, 2555, 3650)
CHANGE_STEPS = (2, 3, 4, 5, 6, 7)
FEATURES = [*[f"age_{days}" for days in AGE_STEPS], *[f"changes_{n}" for n in CHANGE_STEPS],
            "on_shelf"]
YEAR = dt.timedelta(days=365)
# Months of DELETE volume behind a forecast, and as many before them for the trend.
RECENT_MONTHS = 6


# ---- loss risk -------------------------------------------------------------------

def item_features(scoped: DataFrame, history: DataFrame, as_of,
                  policy: StatusPolicy = DEFAULT_POLICY) -> DataFrame:
    """Per item, ``FEATURES`` from what was recorded by ``as_of``.

    Only the date of first availability comes from the item itself, since its other
    columns may have changed later. Without that date a copy counts as old. Repeated
    history rows count once.
    """
    moment = ts_lit(as_of)
    known = history.filter((F.col("changed_at") <= moment) & (F.col("recorded_at") <= moment))
    activity = (known.repartition("item_id").dropDuplicates(["item_id", "history_id"])
                .groupBy("item_id").agg(
                    F.count(F.lit(1)).alias("changes"),
                    F.max(F.struct("changed_at", "history_id", "new_item_status_id")).alias("last")))
    age = F.timestamp_diff("MICROSECOND", F.col("first_available_at"), moment) / F.lit(DAY_MICROS)
    age = F.coalesce(age, F.lit(float(2 * AGE_STEPS[-1])))
    changes = F.coalesce("changes", F.lit(0))
    on_shelf = F.col("last.new_item_status_id") == F.lit(policy.circulating[0])
    return scoped.join(activity, "item_id", "left").select(
        "item_id", "tenant_id", "title_id", "item_status_id", "record_status_id",
        *[(age >= days).cast("double").alias(f"age_{days}") for days in AGE_STEPS],
        *[(changes >= n).cast("double").alias(f"changes_{n}") for n in CHANGE_STEPS],
        F.coalesce(on_shelf, F.lit(False)).cast("double").alias("on_shelf"))


def copies_at(scoped: DataFrame, history: DataFrame, moment,
              policy: StatusPolicy = DEFAULT_POLICY) -> DataFrame:
    """The scoped items that were in use at ``moment``: not terminal, not deleted."""
    deleted = F.col("record_status_id") == F.lit(policy.deleted_record_status)
    gone = deleted & (F.col("record_status_at").isNull() | (F.col("record_status_at") <= ts_lit(moment)))
    in_use = status_as_of(history, moment).filter(~policy.is_terminal(F.col("status_at")))
    return (scoped.filter(F.col("record_status_id").isNotNull() & ~gone)
            .join(in_use.select("item_id"), "item_id", "left_semi"))


def lost_between(history: DataFrame, start, end, policy: StatusPolicy = DEFAULT_POLICY) -> DataFrame:
    """(item_id) of items that entered a lost status after ``start``, up to ``end``."""
    window = (F.col("changed_at") > ts_lit(start)) & (F.col("changed_at") <= ts_lit(end))
    return (history.filter(window & F.col("new_item_status_id").isin(list(policy.lost)))
            .select("item_id").distinct())


def labelled_copies(scoped: DataFrame, history: DataFrame, start, end,
                    policy: StatusPolicy = DEFAULT_POLICY) -> DataFrame:
    """Copies in use at ``start``, with their features then and ``label``: lost by ``end``."""
    lost = lost_between(history, start, end, policy).withColumn("label", F.lit(1.0))
    return (item_features(copies_at(scoped, history, start, policy), history, start, policy)
            .join(lost, "item_id", "left").withColumn("label", F.coalesce("label", F.lit(0.0))))


def fit_loss_model(scoped: DataFrame, history: DataFrame, known_by,
                   policy: StatusPolicy = DEFAULT_POLICY) -> PipelineModel:
    """Learns from the year before ``known_by``, and only from what was recorded by then."""
    end = to_datetime(known_by)
    recorded = history.filter(F.col("recorded_at") <= ts_lit(end))
    rows = labelled_copies(scoped, recorded, end - YEAR, end, policy)
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(maxIter=50, regParam=1e-4)]).fit(reliable_checkpoint(rows))


def _scores(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn("risk_score", vector_to_array("probability")[1])


def loss_risk_scores(scoped: DataFrame, history: DataFrame, run_date,
                     policy: StatusPolicy = DEFAULT_POLICY) -> DataFrame:
    """(tenant_id, item_id, title_id, risk_score) for every active copy.

    The score estimates the chance to go lost, missing or withdrawn within a year.
    """
    active = scoped.filter(policy.is_active(F.col("item_status_id"), F.col("record_status_id")))
    return (_scores(fit_loss_model(scoped, history, run_date, policy),
                    item_features(active, history, run_date, policy))
            .select("tenant_id", "item_id", "title_id", "risk_score"))


def loss_risk_evaluation(scoped: DataFrame, history: DataFrame, start, end,
                         policy: StatusPolicy = DEFAULT_POLICY) -> DataFrame:
    """(item_id, was_lost, score): scores given at ``start``, and what happened by ``end``."""
    model = fit_loss_model(scoped, history, start, policy)
    return (_scores(model, labelled_copies(scoped, history, start, end, policy))
            .select("item_id", (F.col("label") == 1).alias("was_lost"), F.col("risk_score").alias("score")))


def ranking_accuracy(rows: DataFrame, rank: str, piece: Column, positive: str) -> float | None:
    """Share of pairs of a positive and another row in which the positive ranks higher.

    The area under the ROC curve, exactly; ties count half, null ranks come lowest.
    ``piece`` cuts the ranks into stretches that are summed by different tasks.
    None if there are no such pairs.
    """
    ranks = reliable_checkpoint(
        rows.groupBy(rank).agg(F.count_if(F.col(positive)).alias("hits"),
                               F.count_if(~F.col(positive)).alias("others")))
    # Of the others, those at or below a rank; half of its own ones count.
    pairs = F.col("hits") * (F.col("upto") - F.col("others") / 2)
    found = running_sum(ranks, [], rank, piece, "others", "upto").agg(
        F.sum(pairs), F.sum("hits") * F.sum("others")).first()
    return found[0] / found[1] if found[1] else None


def loss_risk_accuracy(evaluated: DataFrame, scoped: DataFrame) -> DataFrame:
    """(copies, lost, auc, newest_first_auc): the model beside ranking new copies highest."""
    rows = reliable_checkpoint(
        evaluated.join(scoped.select("item_id", "first_available_at"), "item_id"))
    counts = rows.agg(F.count(F.lit(1)), F.count_if("was_lost")).first()
    auc = ranking_accuracy(rows, "score", F.floor(F.col("score") * 1000), "was_lost")
    month = F.coalesce(F.trunc(F.to_date("first_available_at"), "month"), date_lit("0001-01-01"))
    newest = ranking_accuracy(rows, "first_available_at", month, "was_lost")
    return rows.sparkSession.createDataFrame(
        [(*counts, auc, newest)], "copies bigint, lost bigint, auc double, newest_first_auc double")


# ---- DELETE volumes --------------------------------------------------------------

def delete_volumes(scoped: DataFrame, rollup: DataFrame, history: DataFrame,
                   control_numbers: DataFrame, policy: StatusPolicy = DEFAULT_POLICY) -> DataFrame:
    """(tenant_id, month, rows): distinct numbers of the titles that fell due for deletion.

    A title without an active copy falls due in every month in which one of its
    copies was deleted and, if all are terminal, in that of their latest change.
    """
    keys = ["tenant_id", "title_id"]
    gone = reliable_checkpoint(rollup.filter("active = 0").select(
        *keys, (F.col("terminal") == F.col("total")).alias("all_terminal")))
    copies = scoped.join(gone, keys)
    deleted = (copies.filter((F.col("record_status_id") == F.lit(policy.deleted_record_status))
                             & F.col("record_status_at").isNotNull())
               .select(*keys, F.col("record_status_at").alias("at")))
    terminal = (copies.filter("all_terminal").select(*keys, "item_id")
                .join(history.groupBy("item_id").agg(F.max("changed_at").alias("at")), "item_id")
                .groupBy(*keys).agg(F.max("at").alias("at")))
    due = (deleted.unionByName(terminal)
           .select(*keys, F.trunc(F.to_date("at"), "month").alias("month")).distinct())
    return distinct_counts(due.join(normalize_identifiers(control_numbers), "title_id"),
                           ["tenant_id", "month"], "number", "rows")


def forecast_volumes(volumes: DataFrame, tenants: DataFrame, first, last,
                     ahead: int = 1) -> DataFrame:
    """(tenant_id, origin, month, forecast_rows) for every origin month first..last.

    A forecast made at the start of its origin covers that month and the next ones,
    ``ahead`` in all, and sees only earlier months. It is the tenant's mean over the
    last months, carried on by the growth of all tenants together, since one tenant's
    few rows say little about a trend.
    """
    origins = F.sequence(date_lit(first), date_lit(last), F.expr("INTERVAL 1 MONTH"))
    seen = (volumes.withColumn("back", F.explode(F.sequence(F.lit(1), F.lit(2 * RECENT_MONTHS))))
            .select("tenant_id", F.add_months("month", F.col("back")).alias("origin"), "rows",
                    (F.col("back") <= RECENT_MONTHS).alias("recent")))
    recent, earlier = F.when(F.col("recent"), F.col("rows")), F.when(~F.col("recent"), F.col("rows"))
    own = seen.groupBy("tenant_id", "origin").agg(F.sum(recent).alias("own"))
    growth = F.pow((F.coalesce(F.sum(recent), F.lit(0)) + 1) / (F.coalesce(F.sum(earlier), F.lit(0)) + 1),
                   F.lit(1 / RECENT_MONTHS))
    steps = F.explode(F.sequence(F.lit(0), F.lit(ahead - 1))).alias("step")
    mean = F.coalesce("own", F.lit(0)) / RECENT_MONTHS
    return (tenants.select("tenant_id", F.explode(origins).alias("origin"))
            .join(own, ["tenant_id", "origin"], "left")
            .join(seen.groupBy("origin").agg(growth.alias("growth")), "origin", "left")
            .select("tenant_id", "origin", "growth", mean.alias("mean"), steps)
            .select("tenant_id", "origin", F.add_months("origin", F.col("step")).alias("month"),
                    (F.col("mean") * F.pow(F.coalesce("growth", F.lit(1.0)),
                                           (RECENT_MONTHS + 1) / 2 + F.col("step"))).alias("forecast_rows")))


def withdrawal_forecast(volumes: DataFrame, org_units: DataFrame, last_month,
                        horizon_months: int = 3) -> DataFrame:
    """(tenant_id, month, forecast_rows): DELETE rows in the months after ``last_month``."""
    last = to_date(last_month).replace(day=1)
    origin = (last + dt.timedelta(days=31)).replace(day=1)
    return (forecast_volumes(volumes, member_systems(org_units), origin, origin, horizon_months)
            .select("tenant_id", "month", "forecast_rows"))


def forecast_backtest(volumes: DataFrame, org_units: DataFrame, first, last) -> DataFrame:
    """Each month's DELETE rows beside the month before and the forecast made for it."""
    volumes = reliable_checkpoint(volumes)
    before = volumes.select("tenant_id", F.add_months("month", 1).alias("month"),
                            F.col("rows").alias("previous"))
    actual, previous = F.coalesce("rows", F.lit(0)), F.coalesce("previous", F.lit(0))
    keys = ["tenant_id", "month"]
    return (forecast_volumes(volumes, member_systems(org_units), first, last)
            .join(volumes, keys, "left").join(before, keys, "left")
            .select(*keys, actual.alias("actual_rows"), previous.alias("previous_rows"),
                    "forecast_rows", (F.col("forecast_rows") - actual).alias("error")))


def forecast_errors(backtest: DataFrame) -> DataFrame:
    """(actual_rows, forecast_error, previous_month_error): total absolute errors."""
    return backtest.agg(
        F.sum("actual_rows").alias("actual_rows"), F.sum(F.abs("error")).alias("forecast_error"),
        F.sum(F.abs(F.col("previous_rows") - F.col("actual_rows"))).alias("previous_month_error"))
