"""Weekly KPIs, updated incrementally without rescanning previously processed plays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tempolake.gold.kpis import WEEK_AND_PLAN, aggregate_weekly_activity
from tempolake.lake import BatchLog, KeyedTable, Lake
from tempolake.model import LOAD
from tempolake.operators import scd
from tempolake.operators.joins import null_safe_join
from tempolake.parallel import run_in_parallel
from tempolake.streaming.dedup import append_deduplicated

_KPI_SCHEMA = (
    "load_no INT, year INT, week INT, subscription_type STRING, weekly_active_users BIGINT, "
    "total_streams BIGINT, total_listen_duration BIGINT, restated BOOLEAN"
)
_USER_WEEK = ["user_id", "year", "week"]
_MEASURES = ("weekly_active_users", "total_streams", "total_listen_duration")
_LATEST_KPI_SPEC = scd.ChangeSpec(keys=WEEK_AND_PLAN, sequence_by=LOAD)


class IncrementalWeeklyKpis:
    """Merges each load into a KPI table and publishes the changed groups.

    Each user keeps the plan from their first record, so all updates are additive. Incoming plays
    are aggregated to one row per user and week, which is used to detect newly active users.
    Activity for the few users whose records have not arrived is also buffered in a separate table.
    """

    def __init__(self, lake: Lake, name: str = "weekly_kpis_current"):
        self.table = KeyedTable(lake, "gold", name, WEEK_AND_PLAN, _get_latest_kpis)
        self.published = BatchLog(lake, "gold", f"{name}_changes")
        self._plans = BatchLog(lake, "gold", f"{name}_plans")
        self._activity = BatchLog(lake, "gold", f"{name}_activity")
        self._waiting = BatchLog(lake, "gold", f"{name}_waiting")

    def refresh(self, load_no: int, plays: DataFrame, users: DataFrame) -> None:
        """Process one load idempotently. Loads must be processed in order."""
        users = users.select("user_id", "subscription_type", LOAD)
        new_users, activity = run_in_parallel(
            self.table.spark,
            lambda: append_deduplicated(
                users, load_no, self._plans, ["user_id"], [LOAD]
            ),
            lambda: self._activity.append_batch(
                load_no, aggregate_weekly_activity(plays)
            ),
        )
        prior_activity = self._activity.before(load_no)
        known_users = self._plans.before(load_no)
        unmatched_df = activity.join(
            self._plans.before(load_no + 1), "user_id", "left_anti"
        )
        self._waiting.store_batch(load_no, unmatched_df.dropna(subset="user_id"))
        deltas = _compute_kpi_deltas(
            activity,
            prior_activity,
            self._waiting.before(load_no),
            new_users,
            known_users,
        )
        updated_kpis = self.published.append_batch(
            load_no, self._restate(deltas, load_no)
        )
        self.table.merge(load_no, updated_kpis)

    def _restate(self, deltas: DataFrame, load_no: int) -> DataFrame:
        """Add the deltas to the stored KPIs and return new totals for the affected groups."""
        self.table.declare(StructType.fromDDL(_KPI_SCHEMA))
        stored_kpis = self.table.read().select(
            *WEEK_AND_PLAN, struct(*_MEASURES).alias("stored")
        )
        measure_columns = {name: (col(name), col("stored")[name]) for name in _MEASURES}
        return null_safe_join(deltas, stored_kpis, WEEK_AND_PLAN, "left").select(
            lit(load_no).alias(LOAD),
            *WEEK_AND_PLAN,
            *(
                coalesce(delta + prior, delta, prior).alias(name)
                for name, (delta, prior) in measure_columns.items()
            ),
            col("stored").isNotNull().alias("restated"),
        )


def _compute_kpi_deltas(
    activity: DataFrame,
    prior_activity: DataFrame,
    buffered_activity: DataFrame,
    new_users: DataFrame,
    known_users: DataFrame,
) -> DataFrame:
    """Compute KPI deltas per group from known users' new plays and new users' plays to date."""
    counted_flag, uncounted_flag = (
        lit(flag).alias("counted") for flag in (True, False)
    )
    (affected_weeks,) = activity.agg(collect_set(_year_week_key())).first()
    known_user_activity = (
        prior_activity.filter(_year_week_key().isin(affected_weeks))
        .select("*", counted_flag)
        .unionByName(activity.select("*", uncounted_flag))
        .transform(_aggregate_pending_activity)
        .join(known_users.drop(LOAD), "user_id")
    )
    new_user_activity = (
        buffered_activity.unionByName(activity)
        .join(new_users, "user_id")
        .select("*", uncounted_flag)
    )
    return (
        known_user_activity.unionByName(
            _aggregate_pending_activity(new_user_activity, "subscription_type")
        )
        .groupBy(*WEEK_AND_PLAN)
        .agg(
            count_if(~col("counted")).alias("weekly_active_users"),
            F.sum("streams").alias("total_streams"),
            F.sum("seconds").alias("total_listen_duration"),
        )
    )


def _aggregate_pending_activity(activity: DataFrame, *attributes: str) -> DataFrame:
    """Sum uncounted activity per user and week, flagging users already `counted` in that week."""
    is_counted = col("counted")
    sums = [
        F.sum(when(~is_counted, col(name))).alias(name)
        for name in ("streams", "seconds")
    ]
    per_user_week = activity.groupBy(*_USER_WEEK, *attributes)
    return per_user_week.agg(*sums, bool_or(is_counted).alias("counted")).dropna(
        subset="streams"
    )


def _year_week_key() -> Column:
    return coalesce(col("year") * 100 + col("week"), lit(0))


def _get_latest_kpis(kpi_updates: DataFrame) -> DataFrame:
    return scd.current_rows(kpi_updates, _LATEST_KPI_SPEC)
