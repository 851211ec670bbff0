"""Finalized weekly submission totals, with counts of late-arriving rows."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.expressions import literal, utc_date
from chalkline.operators.frames import aggregate, project, union_by_name
from chalkline.storage.merging import MergingTable
from chalkline.streaming.job import StreamJob

_KEY_COLUMNS = ("system", "week_start")
_SCHEMA = "system bigint, week_start date, n_arrived bigint, n_at_close bigint"
# Windows align to the Unix epoch, a Thursday; the 96-hour offset starts them on Mondays, UTC.
_WEEK_WINDOW_EXPR = "window(received_at, '168 hours', '168 hours', '96 hours')"


class ClosedWeeks(StreamJob):
    """Aggregates an `attendance_spans` feed into one row per district and closed week.

    A week closes when the watermark reaches its end, that is, once the feed has a row received at
    least `watermark_delay` after it. Its `n_at_close` is then emitted once and never changes. The
    week is evicted from streaming state, so state holds only open weeks however long the job runs.
    Rows that arrive for it later are counted in `n_after_close`. A single row with a timestamp far
    in the future closes all earlier weeks.

    Spark drops late rows without reporting their keys, so every incoming row is also counted in the
    stored table, and the late count is derived as the difference.
    """

    OUTPUT_MODE = "append"

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        watermark_delay: timedelta = timedelta(days=14),
    ) -> None:
        super().__init__(state_dir)
        self._patience = f"{watermark_delay // timedelta(seconds=1)} seconds"
        self._weeks = MergingTable(
            spark,
            f"{state_dir}/result",
            _SCHEMA,
            _merge_counts,
            _KEY_COLUMNS,
            replays_last_only=True,
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        submissions = project(feed, "received_at", system="district_no")
        watermarked = submissions.withWatermark("received_at", self._patience)
        closed_weeks = aggregate(
            watermarked, ["system", _WEEK_WINDOW_EXPR], n_at_close="count(*)"
        )
        week_start_expr = f"trunc({utc_date('received_at')}, 'week')"
        return union_by_name(
            [
                project(
                    closed_weeks,
                    "system",
                    "n_at_close",
                    week_start=utc_date("window.start"),
                ),
                project(
                    submissions, "system", week_start=week_start_expr, n_arrived="1L"
                ),
            ]
        )

    def store(self, batch_df: DataFrame, batch: str) -> None:
        self._weeks.upsert(_merge_counts(batch_df), batch)

    def result(self) -> DataFrame:
        weeks = self._weeks.read()
        [latest_closed_week] = (
            weeks.filter("n_at_close > 0").selectExpr("string(max(week_start))").first()
        )
        closed_weeks = weeks.filter(
            f"week_start <= {literal(latest_closed_week)}"
        ).fillna(0, ["n_at_close"])
        return project(
            closed_weeks,
            *_KEY_COLUMNS,
            "n_at_close",
            n_after_close="n_arrived - n_at_close",
        )


def _merge_counts(counts: DataFrame) -> DataFrame:
    return aggregate(
        counts, _KEY_COLUMNS, n_arrived="sum(n_arrived)", n_at_close="sum(n_at_close)"
    )
