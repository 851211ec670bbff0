"""Each school's lowest test participation rate, updated as counts arrive."""

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.expressions import null_unless
from chalkline.operators.frames import aggregate
from chalkline.plans.preview.participation import (
    compute_enrolment_counts,
    merge_cells,
    compute_subgroup_participation,
)
from chalkline.rules import PREVIEW_RULES, PreviewRules
from chalkline.storage.merging import MergingTable, UpsertTable
from chalkline.streaming.job import StreamJob
from chalkline.vocabulary import SCHOOL_KEY

_CELL_SCHEMA = """
    system bigint, school bigint, subgroup string, subject string, enrolled bigint, tested bigint"""
_SCHEMA = """
    system bigint, school bigint, lowest_rate bigint, lowest_subgroup string, n_rated bigint,
    n_below_95 bigint"""


class ParticipationMonitor(StreamJob):
    """Aggregates a `school_base` feed into one row per pooled school with its lowest subgroup rate.

    Subject counts are stored unsuppressed, so a subject counts in full once it meets the minimum size.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        directory: DataFrame,
        rules: PreviewRules = PREVIEW_RULES,
    ) -> None:
        super().__init__(state_dir)
        self._directory = directory
        self._rules = rules
        self._cells = MergingTable(
            spark,
            f"{state_dir}/cells",
            _CELL_SCHEMA,
            merge_cells,
            SCHOOL_KEY,
            replays_last_only=True,
        )
        self._schools = UpsertTable(spark, f"{state_dir}/result", _SCHEMA, SCHOOL_KEY)

    def store(self, batch_df: DataFrame, batch: str) -> None:
        cells = compute_enrolment_counts(batch_df, self._rules)
        self._cells.upsert(cells, batch, self._revise)

    def result(self) -> DataFrame:
        return self._schools.read()

    def _revise(self, stored: DataFrame, incoming: DataFrame) -> None:
        # Rows are pre-aggregated to a few per school, so one shuffle serves all three aggregations.
        cells = merge_cells(stored.unionByName(incoming).repartition(*SCHOOL_KEY))
        subgroup_rate_expr = null_unless(
            "participation_rate IS NOT NULL", "struct(participation_rate, subgroup)"
        )
        schools = aggregate(
            compute_subgroup_participation(cells, self._directory, self._rules),
            SCHOOL_KEY,
            lowest_rate="min(participation_rate)",
            lowest_subgroup=f"min({subgroup_rate_expr}).subgroup",
            n_rated="count(participation_rate)",
            n_below_95="count_if(meet_95_participation = 0)",
        )
        self._schools.revise(schools)
