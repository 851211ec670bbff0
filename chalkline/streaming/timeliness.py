"""Weekly timeliness metrics for districts' attendance submissions."""

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.expressions import utc_date
from chalkline.operators.frames import aggregate, project
from chalkline.storage.merging import UpsertTable
from chalkline.streaming.job import StreamJob
from chalkline.students.attendance import HAS_ENROLMENT_GRADE

_KEY_COLUMNS = ("system", "week_start")
_SCHEMA = (
    "system bigint, week_start date, n_rows bigint, n_late bigint, n_unusable bigint"
)


class SubmissionTimeliness(StreamJob):
    """Counts total, late and unusable rows of an `attendance_spans` feed per district and week.

    Weeks begin on Monday, UTC. A row is late if it is received more than `grace_days` after its span
    ended, and unusable if it has no K-12 grade or its `isp_days` is null or zero.
    """

    def __init__(
        self, spark: SparkSession, state_dir: str, grace_days: int = 30
    ) -> None:
        super().__init__(state_dir)
        self._grace_days = grace_days
        self._weeks = UpsertTable(spark, f"{state_dir}/result", _SCHEMA, _KEY_COLUMNS)

    def transform(self, feed: DataFrame) -> DataFrame:
        submissions = project(
            feed,
            "*",
            system="district_no",
            received_on=utc_date("received_at"),
            week_start="trunc(received_on, 'week')",
        )
        return aggregate(
            submissions,
            _KEY_COLUMNS,
            n_rows="count(*)",
            n_late=f"count_if(datediff(received_on, end_date) > {self._grace_days})",
            n_unusable=f"count_if(({HAS_ENROLMENT_GRADE} AND isp_days <> 0) IS NOT TRUE)",
        )

    def store(self, batch_df: DataFrame, batch: str) -> None:
        self._weeks.revise(batch_df)

    def result(self) -> DataFrame:
        return self._weeks.read()
