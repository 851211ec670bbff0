"""Incrementally update stored success rates with late-arriving test counts."""

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.expressions import case_when
from chalkline.operators.frames import aggregate, project
from chalkline.plans.preview import success
from chalkline.rules import PREVIEW_RULES, PreviewRules
from chalkline.sources.tables import Sources
from chalkline.storage.merging import MergingTable, UpsertTable
from chalkline.storage.scratch import resolve_output_dir
from chalkline.vocabulary import (
    CELL_KEY,
    SCHOOL_KEY,
    SCHOOL_SUBGROUP_KEY,
    COUNT_AGGREGATES,
)

RATE_KEY = ("year", *SCHOOL_SUBGROUP_KEY)

_CELL_SCHEMA = """
    year int, system bigint, school bigint, subject string, subgroup string, valid_tests bigint,
    n_success bigint"""
_RATE_SCHEMA = """
    year int, system bigint, school bigint, subgroup string, pool string, valid_tests bigint,
    n_success bigint, pct_on_mastered double, upper_bound_ci double"""


class SuccessRateStore:
    """Stores the preview success rates computed over all merged batches.

    Unsuppressed subject counts are stored alongside the rates because late-arriving rows can bring
    a subject up to the minimum size, at which point its earlier rows must be included too.
    """

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        directory: DataFrame,
        rules: PreviewRules,
    ) -> None:
        self._directory = directory
        self._rules = rules
        self._cells = MergingTable(
            spark, f"{store_dir}/cells", _CELL_SCHEMA, _sum_cell_counts, RATE_KEY
        )
        self._rates = UpsertTable(spark, f"{store_dir}/rates", _RATE_SCHEMA, RATE_KEY)

    def merge(self, counts_df: DataFrame, batch: str) -> None:
        """Merge test counts and recompute the affected rates. Idempotent per `batch` name."""
        cells = success.subject_cells(counts_df, self._rules)
        self._cells.upsert(cells, batch, self._revise)

    def compact(self) -> None:
        """Compact the merged batches into one to speed up merges and reads."""
        self._cells.compact()
        self._rates.compact()

    def rates(self) -> DataFrame:
        """Return a snapshot of the current rates. It stays valid for a day after a later merge."""
        return self._rates.read()

    def _revise(self, stored_df: DataFrame, incoming_df: DataFrame) -> None:
        cells = _sum_cell_counts(
            stored_df.unionByName(incoming_df).repartition(*SCHOOL_KEY)
        )
        self._rates.revise(success.success_rates(cells, self._directory, self._rules))


def _sum_cell_counts(cells: DataFrame) -> DataFrame:
    return aggregate(cells, CELL_KEY, **COUNT_AGGREGATES)


def diff_rates(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Join each rate to its previous value and label it "inserted", "updated" or "unchanged"."""
    value_columns = ("valid_tests", "pct_on_mastered")
    before_columns = {f"{name}_before": name for name in value_columns}
    has_changed = " OR ".join(
        f"{old} IS DISTINCT FROM {new}" for old, new in before_columns.items()
    )
    return project(
        after_df.join(
            project(before_df, *RATE_KEY, **before_columns), list(RATE_KEY), "left"
        ),
        *RATE_KEY,
        *before_columns,
        *value_columns,
        outcome=case_when(
            ("valid_tests_before IS NULL", "'inserted'"),
            (has_changed, "'updated'"),
            otherwise="'unchanged'",
        ),
    )


def refresh_success_rates(
    spark: SparkSession,
    source_dir: str,
    output_dir: str = "",
    rules: PreviewRules = PREVIEW_RULES,
) -> DataFrame:
    """Store rates for counts received before September, merge late counts and return the diff.

    If the late counts have already been merged, every rate is reported as unchanged.
    """
    sources = Sources(spark, source_dir)
    store_dir = f"{resolve_output_dir(spark, output_dir)}/success_rates"
    store = SuccessRateStore(spark, store_dir, sources["school_directory"], rules)
    is_on_time = "received_at < make_timestamp_ltz(year, 9, 1, 0, 0, 0, 'UTC')"
    store.merge(sources["school_base"].filter(is_on_time), "first delivery")
    before_df = store.rates()
    store.merge(sources["school_base"].filter(f"NOT {is_on_time}"), "supplement")
    return diff_rates(before_df, store.rates())
