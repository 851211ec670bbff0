"""Upsert resubmissions and corrections into a stored table of enrolment spans."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.expressions import utc_midnight
from chalkline.operators.frames import project
from chalkline.sources.tables import Sources
from chalkline.storage.merging import MergeOnReadTable
from chalkline.storage.scratch import resolve_output_dir
from chalkline.students import attendance

# Splits a school year's submissions into autumn, spring and summer corrections.
PERIOD_BOUNDARIES = (date(2016, 1, 1), date(2016, 6, 1))


class SpanStore:
    """Stores one row per span, independent of batch boundaries and merge order."""

    def __init__(self, spark: SparkSession, table_dir: str) -> None:
        self._table = MergeOnReadTable(
            spark,
            table_dir,
            attendance.SPAN_SUMMARY_SCHEMA,
            attendance.merge_spans,
            attendance.ENROLMENT_KEYS,
        )

    def merge(self, spans_df: DataFrame, batch: str) -> None:
        """Upsert the spans in `spans_df`. Idempotent per `batch` name."""
        self._table.upsert(attendance.summarize_spans(spans_df), batch)

    def compact(self) -> None:
        """Compact the merged batches into one to speed up reads."""
        self._table.compact()

    def spans(self) -> DataFrame:
        """Return deduplicated spans with version metadata and whether the absence job can use them."""
        return project(
            self._table.read(),
            *attendance.SPAN_COLUMNS,
            "n_versions",
            "first_received_at",
            "last_received_at",
            usable=attendance.IS_USABLE,
        )


def upsert_attendance_spans(
    spark: SparkSession,
    source_dir: str,
    output_dir: str = "",
    cuts: Sequence[date] = PERIOD_BOUNDARIES,
) -> DataFrame:
    """Upsert a completed year's rows into a `SpanStore`, one batch per period between `cuts`.

    A rerun with the same `cuts` resumes from the first incomplete period.
    """
    spans_df = Sources(spark, source_dir)["attendance_spans"]
    store = SpanStore(spark, f"{resolve_output_dir(spark, output_dir)}/enrolment_spans")
    for start, end in pairwise([None, *sorted(set(cuts)), None]):
        batch_df = spans_df
        if start:
            batch_df = batch_df.filter(f"received_at >= {utc_midnight(start)}")
        if end:
            batch_df = batch_df.filter(f"received_at < {utc_midnight(end)}")
        store.merge(batch_df, f"received {start or ''}..{end or ''}")
    return store.spans()
