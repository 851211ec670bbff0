"""Sessionization of districts' attendance submissions into bursts, with inactivity alerts."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.expressions import literal, null_unless
from chalkline.operators.frames import aggregate, project, union_by_name
from chalkline.operators.joins import join_lookup
from chalkline.storage.merging import MergingTable, UpsertTable
from chalkline.storage.scratch import RollingCheckpoint
from chalkline.streaming.job import StreamJob

_SLOT_KEYS = ("system", "slot")
_ACTIVITY_AGGS = {
    "first_received_at": "min(first_received_at)",
    "last_received_at": "max(last_received_at)",
    "n_rows": "sum(n_rows)",
}
_ACTIVITY_SCHEMA = (
    "first_received_at timestamp, last_received_at timestamp, n_rows bigint"
)
_CELL_SCHEMA = f"system bigint, slot bigint, school bigint, {_ACTIVITY_SCHEMA}"
_DISTRICT_SCHEMA = f"""
    system bigint, heard_at timestamp, is_waiting boolean,
    bursts array<struct<{_ACTIVITY_SCHEMA}, n_schools bigint, alerted_at timestamp>>"""
_NOTIFICATION_SCHEMA = "system bigint, alerted_at timestamp, event string, batch bigint"


class DistrictInactivityMonitor(StreamJob):
    """Sessionizes an `attendance_spans` feed into one row per district and burst.

    A burst is a session in which consecutive rows are at most `gap` apart. Its alert is due `gap`
    after its last row and is raised once any district sends a row later than that: timeouts use
    event time, not processing time. Late rows are never dropped. They may extend a burst or merge
    two, which moves or withdraws an alert; `notices` lists each such event once.

    Rows in the same time slot of length `gap` always belong to one burst, so the state is just a
    first timestamp, a last timestamp and a count per school and slot. A batch recomputes the
    districts that it has rows for, and those that it causes to time out.
    """

    def __init__(
        self, spark: SparkSession, state_dir: str, gap: timedelta = timedelta(hours=168)
    ) -> None:
        super().__init__(state_dir)
        self._gap = gap // timedelta(microseconds=1)
        if self._gap <= 0:
            raise ValueError("the gap must be positive")
        self._cells, self._notices = (
            MergingTable(
                spark, path, schema, merge_fn, ["system"], replays_last_only=True
            )
            for path, schema, merge_fn in (
                (f"{state_dir}/cells", _CELL_SCHEMA, _merge_cells),
                (f"{state_dir}/notices", _NOTIFICATION_SCHEMA, lambda df: df),
            )
        )
        self._districts = UpsertTable(
            spark, f"{state_dir}/result", _DISTRICT_SCHEMA, ["system"]
        )
        self._revisions = RollingCheckpoint(spark)

    def store(self, batch_df: DataFrame, batch: str) -> None:
        received_micros = "unix_micros(received_at)"
        cells = project(
            batch_df,
            system="district_no",
            slot=f"{received_micros} - pmod({received_micros}, {self._gap})",
            school="school_no",
            first_received_at="received_at",
            last_received_at="received_at",
            n_rows="1L",
        )
        self._cells.upsert(
            _merge_cells(cells), batch, partial(self._revise, batch=batch)
        )

    def result(self) -> DataFrame:
        return _explode_bursts(self._districts.read())

    def notices(self) -> DataFrame:
        """Return the log of `raised` and `withdrawn` alerts: system, alerted_at, event and batch."""
        return self._notices.read()

    def _revise(self, stored: DataFrame, incoming: DataFrame, batch: str) -> None:
        existing = self._districts.read()
        cells = union_by_name([stored, incoming])
        event_times = existing.select("heard_at").union(
            cells.select("last_received_at")
        )
        max_event_time = literal(
            event_times.selectExpr("unix_micros(max(heard_at))").first()[0]
        )
        is_due = (
            f"is_waiting AND unix_micros(heard_at) + {self._gap} < {max_event_time}"
        )
        timed_out = existing.filter(is_due).join(
            cells.select("system").distinct(), "system", "anti"
        )

        deadline = f"unix_micros(last_received_at) + {self._gap}"
        bursts = project(
            union_by_name(
                [
                    sessionize_bursts(cells, self._gap),
                    _explode_bursts(timed_out).drop("alerted_at"),
                ]
            ),
            "*",
            alerted_at=null_unless(
                f"{deadline} < {max_event_time}", f"timestamp_micros({deadline})"
            ),
        )
        # A district has at most one burst per slot, so the time range bounds the collected list.
        districts = aggregate(
            bursts,
            ["system"],
            heard_at="max(last_received_at)",
            is_waiting="bool_or(alerted_at IS NULL)",
            bursts=f"collect_list(struct({', '.join(_ACTIVITY_AGGS)}, n_schools, alerted_at))",
        )
        updated = self._revisions.settle(districts)
        # Write notifications first: once districts are updated, a replayed batch would see no diff.
        notifications = project(_diff_alerts(existing, updated), "*", batch=f"{batch}L")
        self._notices.upsert(notifications, batch)
        self._districts.revise(updated)


def sessionize_bursts(cells: DataFrame, gap_micros: int) -> DataFrame:
    """Sessionize each district's cells into bursts, using each slot's first and last timestamps."""
    slots = aggregate(cells, _SLOT_KEYS, **_ACTIVITY_AGGS)
    endpoints = project(
        slots, *_SLOT_KEYS, mark="explode(array(first_received_at, last_received_at))"
    )
    session_expr = f"session_window(mark, '{gap_micros} microseconds')"
    sessions = aggregate(
        endpoints,
        ["system", session_expr],
        burst="min(slot)",
        slots="collect_set(slot)",
    )
    burst_cells = join_lookup(
        cells, project(sessions, "system", "burst", slot="explode(slots)"), _SLOT_KEYS
    )
    bursts = aggregate(
        burst_cells,
        ["system", "burst"],
        **_ACTIVITY_AGGS,
        n_schools="count(DISTINCT school)",
    )
    return bursts.drop("burst")


def _merge_cells(cells: DataFrame) -> DataFrame:
    return aggregate(cells, [*_SLOT_KEYS, "school"], **_ACTIVITY_AGGS)


def _explode_bursts(districts: DataFrame) -> DataFrame:
    return project(districts, "system", "inline(bursts)")


def _diff_alerts(existing: DataFrame, updated: DataFrame) -> DataFrame:
    replaced = existing.join(updated.select("system"), "system", "semi")
    signed_alerts = union_by_name(
        project(_explode_bursts(districts), "system", "alerted_at", sign=sign)
        for districts, sign in ((replaced, "-1"), (updated, "1"))
    )
    event_expr = "CASE sum(sign) WHEN 1 THEN 'raised' WHEN -1 THEN 'withdrawn' END"
    return aggregate(signed_alerts, ["system", "alerted_at"], event=event_expr).dropna()
