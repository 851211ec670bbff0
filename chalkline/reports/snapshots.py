"""Point-in-time snapshots of the accountability file, and diffs caused by late-arriving data."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.expressions import case_when, utc_midnight
from chalkline.operators.frames import project
from chalkline.plans.modeling.outputs import ACCOUNTABILITY_FILE
from chalkline.plans.modeling.plan import ModelingRun
from chalkline.plans.run import run_concurrently
from chalkline.rules import MODELING_RULES, ModelingRules
from chalkline.sources.tables import Sources
from chalkline.storage.outputs import OutputFolder
from chalkline.storage.scratch import resolve_output_dir
from chalkline.vocabulary import CELL_KEY

COMPARED_COLUMNS = ("pool", "valid_tests", "pct_prof_adv", "pctile_rank")


def take_snapshot(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    rules: ModelingRules,
    day: date,
) -> DataFrame:
    """Publish the accountability snapshot for `day`, using test counts received before that day."""
    base_df = Sources(spark, source_dir)["school_base"].filter(
        f"received_at < {utc_midnight(day)}"
    )
    sources = Sources(spark, source_dir, {"school_base": base_df})
    output_folder = OutputFolder(spark, output_dir, day)
    return ModelingRun(sources, rules).publish(output_folder, ACCOUNTABILITY_FILE)


def diff_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the "added" and "changed" rows of `new_df`, with their values in both snapshots."""
    before_df = project(
        old_df,
        *CELL_KEY,
        existed="true",
        **{f"{name}_old": name for name in COMPARED_COLUMNS},
    )
    after_df = project(
        new_df, *CELL_KEY, **{f"{name}_new": name for name in COMPARED_COLUMNS}
    )
    has_changed = " OR ".join(
        f"{name}_old IS DISTINCT FROM {name}_new" for name in COMPARED_COLUMNS
    )
    outcome_expr = case_when(("existed IS NULL", "'added'"), (has_changed, "'changed'"))
    return project(
        after_df.join(before_df, list(CELL_KEY), "left"),
        *CELL_KEY,
        f"{outcome_expr} AS outcome",
        *(f"{name}_{suffix}" for name in COMPARED_COLUMNS for suffix in ("old", "new")),
    ).filter("outcome IS NOT NULL")


def accountability_snapshot_diff(
    spark: SparkSession,
    source_dir: str,
    output_dir: str = "",
    rules: ModelingRules = MODELING_RULES,
    old_day: date = date(2015, 9, 6),
    new_day: date = date(2015, 9, 29),
) -> DataFrame:
    """Write snapshots of the accountability file for two dates and return their diff."""
    if old_day >= new_day:
        raise ValueError("the old snapshot must lie before the new one")
    snapshot_dir = resolve_output_dir(spark, output_dir)
    write_snapshot = partial(take_snapshot, spark, source_dir, snapshot_dir, rules)
    old_df, new_df = run_concurrently(
        spark, partial(write_snapshot, old_day), partial(write_snapshot, new_day)
    )
    return diff_snapshots(old_df, new_df)
