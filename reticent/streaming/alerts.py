"""Monitor the audit log for probing: refusal bursts and sessions that can infer sensitive data."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reticent.access.audit_log import AuditLog
from reticent.access.requests import Authorizer
from reticent.dependencies.closure import Dependencies
from reticent.dependencies.inference import RequestInference
from reticent.functions.sets import to_sorted_string, set_fingerprint
from reticent.functions.times import to_microseconds, time_bucket_start
from reticent.operators.execution import checkpoint, checkpoint_lookup_table
from reticent.operators.joins import null_safe_join, union_by_name
from reticent.sources.store import Store
from reticent.streaming.live import LiveTable

BURST_WINDOW = timedelta(minutes=10)
BURST_REFUSAL_THRESHOLD = 5
SESSION_GAP = timedelta(minutes=30)

_MICROS_PER_DAY = to_microseconds(timedelta(days=1))
_PRINCIPAL_TS_KEYS = ["principal", "ts"]
_WINDOW_KEYS = ["principal", "window_start"]
_SLOT_KEYS = ["principal", "slot"]
_COUNT_EXPRS = {
    "n_requests": "count(1)",
    "n_denied": "count_if(decision = 'denied')",
    "n_no_grant": "count_if(decision = 'no_grant')",
}


def _epoch_day_expr(ts_col: str, offset_micros: int = 0) -> str:
    """Return a SQL expression for the UTC epoch day of `ts_col` plus `offset_micros`."""
    return f"(unix_micros({ts_col}) + {offset_micros}) div {_MICROS_PER_DAY}"


def _sum_windows(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_WINDOW_KEYS).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in _COUNT_EXPRS)
    )


def _aggregate_activity(activity: DataFrame, *keys: str) -> DataFrame:
    return activity.groupBy(*keys).agg(
        F.expr("min(first_ts) AS first_ts"),
        F.expr("max(last_ts) AS last_ts"),
        F.expr("sum(n_requests) AS n_requests"),
    )


class BurstMonitor:
    """Maintains `alerts`: the windows in which a principal was refused at least `refusals` times."""

    def __init__(
        self,
        store: Store,
        authorizer: Authorizer,
        window: timedelta = BURST_WINDOW,
        refusals: int = BURST_REFUSAL_THRESHOLD,
    ):
        self._authorizer = authorizer
        self._window = window
        self._refusals = refusals
        self._counts = LiveTable(
            store, "window_counts", _WINDOW_KEYS, [_epoch_day_expr("window_start")]
        )
        self.table = LiveTable(
            store, "alerts", _WINDOW_KEYS, [_epoch_day_expr("window_start")]
        )

    def __call__(self, batch_df: DataFrame, version: int) -> None:
        counts = (
            self._authorizer.decide(AuditLog.of_batch(batch_df, _PRINCIPAL_TS_KEYS))
            .groupBy(
                "principal", time_bucket_start("ts", self._window).alias("window_start")
            )
            .agg(
                *(
                    F.expr(f"{count_expr} AS {name}")
                    for name, count_expr in _COUNT_EXPRS.items()
                )
            )
        )
        totals = self._counts.fold(version, counts, _sum_windows)
        alerts = totals.filter(f"n_denied + n_no_grant >= {self._refusals}")
        # Counts only increase, so alerts are upserted but never retracted.
        self.table.replace(version, alerts, alerts)


class SessionMonitor:
    """Maintains `alerts`: sessions whose individually safe requests together reveal sensitive data.

    Requests are aggregated into time slots as long as the session gap, so a slot never spans two
    sessions. Sessions are then sequences of slots, so even for a continuously active service the
    row count is bounded by the number of slots. A batch reads only the days its sessions span.
    """

    def __init__(
        self, store: Store, dependencies: Dependencies, gap: timedelta = SESSION_GAP
    ):
        self._dependencies = dependencies
        self._gap = gap
        self._slots = LiveTable(store, "slots", _SLOT_KEYS, [_epoch_day_expr("slot")])
        self._alerts = LiveTable(store, "alerts", _SLOT_KEYS, [_epoch_day_expr("slot")])

    def alerts(self) -> DataFrame:
        return self._alerts.read().drop("slot")

    def _record(self, batch_df: DataFrame, version: int) -> DataFrame:
        """Update the affected slots, each with one activity row and a row per requested attribute."""
        inference = RequestInference(
            AuditLog.of_batch(batch_df, _PRINCIPAL_TS_KEYS), self._dependencies
        )
        accepted = checkpoint(
            inference.accepted().withColumn("slot", time_bucket_start("ts", self._gap))
        )
        requested_attrs = checkpoint_lookup_table(
            self._dependencies.involved(inference.asked)
        )
        updates = union_by_name(
            accepted.selectExpr(
                *_SLOT_KEYS, "ts AS first_ts", "ts AS last_ts", "1L AS n_requests"
            ),
            accepted.join(requested_attrs, "owner").select(*_SLOT_KEYS, "attribute"),
        )
        return self._slots.fold(
            version,
            updates,
            lambda df: _aggregate_activity(df, *_SLOT_KEYS, "attribute"),
        )

    def _changed_sessions(
        self, slots: DataFrame, updated_slots: DataFrame
    ) -> DataFrame:
        """Return all `slots` of sessions containing an updated slot, with the session as `owner`."""
        principals = updated_slots.select("principal").distinct()
        principal_window = Window.partitionBy("principal").orderBy("slot")
        session_window = Window.partitionBy("principal", "start")
        within_gap = f"unix_micros(first_ts) - unix_micros(last_before) < {to_microseconds(self._gap)}"
        return (
            null_safe_join(slots, principals, ["principal"], "left_semi")
            .join(
                updated_slots.selectExpr(*_SLOT_KEYS, "true AS is_touched"),
                _SLOT_KEYS,
                "left",
            )
            .withColumn("last_before", F.lag("last_ts").over(principal_window))
            .withColumn(
                "start",
                F.expr(f"max(if({within_gap}, NULL, slot))").over(principal_window),
            )
            .withColumn("changed", F.max("is_touched").over(session_window))
            .filter("changed")
            .selectExpr(*slots.columns, "struct(principal, start AS slot) AS owner")
        )

    def _days_around(self, slots: DataFrame) -> set[int]:
        """Return the epoch days of `slots` and their adjacent slots."""
        day_exprs = ", ".join(
            _epoch_day_expr("slot", offset * to_microseconds(self._gap))
            for offset in (-1, 0, 1)
        )
        return {
            row[0]
            for row in slots.selectExpr(f"explode(array({day_exprs}))")
            .distinct()
            .collect()
        }

    def _whole_sessions(
        self, updated_slots: DataFrame, version: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the slot state and changed sessions, loading more days until none is truncated."""
        days, radius = self._days_around(updated_slots), 1
        while True:
            days_array = F.lit(sorted(days)).cast("array<bigint>")
            days_df = updated_slots.sparkSession.range(1).select(
                F.explode(days_array).alias("day")
            )
            day_starts = days_df.selectExpr(
                f"timestamp_micros(day * {_MICROS_PER_DAY}) AS slot"
            )
            state = self._slots.filed_with(day_starts, version).filter(
                F.expr(_epoch_day_expr("slot")).isin(days)
            )
            activity = state.filter("attribute IS NULL").drop("attribute")
            slots = checkpoint(self._changed_sessions(activity, updated_slots))
            missing_days = self._days_around(slots) - days
            if not missing_days:
                return state, slots
            days |= {
                day + offset
                for day in missing_days
                for offset in range(1 - radius, radius)
            }
            radius *= 2

    def _secrets(self, facts: DataFrame) -> DataFrame:
        """Return `inferred_sensitive` per `owner`, computing one closure per distinct fact set."""
        facts = checkpoint(facts)
        fingerprints = checkpoint(
            facts.groupBy("owner").agg(set_fingerprint("attribute").alias("set"))
        )
        representatives = fingerprints.groupBy("set").agg(F.expr("min(owner) AS owner"))
        set_ids = checkpoint_lookup_table(
            representatives.withColumn("number", F.monotonically_increasing_id())
        )
        distinct_facts = facts.join(set_ids, "owner").selectExpr(
            "number AS owner", "attribute"
        )
        inferred = (
            self._dependencies.only_sensitive(
                self._dependencies.derive(checkpoint(distinct_facts))
            )
            .groupBy(F.expr("owner AS number"))
            .agg(
                to_sorted_string("collect_list(attribute)").alias("inferred_sensitive")
            )
            .join(set_ids.drop("owner"), "number")
        )
        return null_safe_join(fingerprints, inferred, ["set"]).select(
            "owner", "inferred_sensitive"
        )

    def __call__(self, batch_df: DataFrame, version: int) -> None:
        updated_slots = self._record(batch_df, version).filter("attribute IS NULL")
        state, slots = self._whole_sessions(updated_slots, version)
        requested_attrs = state.filter("attribute IS NOT NULL").join(slots, _SLOT_KEYS)
        inferred = self._secrets(
            requested_attrs.select("owner", "attribute").distinct()
        )
        sessions = _aggregate_activity(
            slots.join(inferred, "owner"), "owner", "inferred_sensitive"
        )
        alerts = sessions.selectExpr(
            "owner.*",
            "first_ts AS session_start",
            "last_ts AS session_end",
            "n_requests",
            "inferred_sensitive",
        )
        # Clearing every slot also removes stale alerts for sessions that have since merged.
        self._alerts.replace(version, slots, alerts)
