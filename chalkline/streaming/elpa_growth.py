"""English learners' best scores and growth status, updated as test records arrive."""

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.expressions import value_where
from chalkline.operators.frames import aggregate, project
from chalkline.rules import MODELING_RULES, ProficiencyRules
from chalkline.storage.merging import UpsertTable
from chalkline.streaming.job import StreamJob
from chalkline.students.proficiency import (
    max_if_complete,
    has_met_growth,
    parse_records,
)

_SCHEMA = """
    student_key bigint, composite decimal(3, 1), composite_prior decimal(3, 1),
    met_growth boolean"""


class ElpaGrowth(StreamJob):
    """Aggregates an `elpa_records` feed into one row per student with a composite score this year.

    Either year may arrive first. A prior-year record without a score sets the prior score to null.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        rules: ProficiencyRules = MODELING_RULES.proficiency,
    ) -> None:
        super().__init__(state_dir)
        self._rules = rules
        self._students = UpsertTable(
            spark, f"{state_dir}/result", _SCHEMA, ["student_key"]
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        students = aggregate(
            parse_records(feed),
            ["student_key"],
            composite=value_where(f"year = {self._rules.year}", "composite"),
            composite_prior=max_if_complete(
                "composite", f"year = {self._rules.year - 1}"
            ),
        )
        scored_students = students.filter("composite IS NOT NULL")
        return project(scored_students, "*", met_growth=has_met_growth(self._rules))

    def store(self, batch_df: DataFrame, batch: str) -> None:
        self._students.revise(batch_df)

    def result(self) -> DataFrame:
        return self._students.read()
