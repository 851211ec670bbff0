"""Track preview grades by year and each school's consecutive years on targeted support."""

import hashlib
import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.expressions import is_in, null_unless
from chalkline.functions.rates import growth_targets
from chalkline.operators.frames import aggregate, project, union_by_name, update
from chalkline.plans.preview import reported
from chalkline.plans.preview.plan import PreviewRun
from chalkline.plans.run import run_concurrently, step
from chalkline.rules import PREVIEW_RULES, PreviewRules
from chalkline.sources.tables import Sources
from chalkline.storage.scratch import resolve_output_dir
from chalkline.storage.tables import StoredTable
from chalkline.vocabulary import SCHOOL_KEY

log = logging.getLogger(__name__)

# Number of years of results used to identify the bottom five percent.
POOLED_YEARS = 3

_YEARLY_SOURCES = ("school_base", "value_added", "reported_rates")
_GRADE_COLUMNS = (*SCHOOL_KEY, "final_average", "final_grade", "targeted_support")
_SCHEMA = """
    year int, system bigint, school bigint, final_average double, final_grade string,
    targeted_support int, support_years int, exited boolean"""


class LaterYearRun(PreviewRun):
    """Pipeline run for a year after the first, using sources from `get_sources_for_year`."""

    @step
    def absenteeism_targets(self) -> DataFrame:
        reports = reported.get_absence_reports(
            self.sources["reported_rates"], self.rules.year - 1
        )
        rates = reports.withColumnRenamed("pct_ca", "pct_chronically_absent")
        return reported.absenteeism_targets(rates, self.rules)


def get_sources_for_year(sources: Sources, year: int, rules: PreviewRules) -> Sources:
    """Union the sources with their `later_` tables and filter to the lookback window for `year`.

    Targets are not provided after the first year, so all are derived from the reported rates.
    """
    tables = {
        name: union_by_name(
            [
                sources[name].filter(f"year <= {rules.year}"),
                sources[f"later_{name}"].filter(f"year > {rules.year}"),
            ]
        ).filter(f"year BETWEEN {year - POOLED_YEARS + 1} AND {year}")
        for name in _YEARLY_SOURCES
    }
    meets_min_n = f"n_students >= {rules.min_n}"
    targets = growth_targets(null_unless(meets_min_n, "rate"), rules.targets)
    tables["reported_rates"] = update(
        tables["reported_rates"],
        eligible=f"int({meets_min_n})",
        amo_target=targets["amo_target"],
        amo_target_double=targets["amo_target_4"],
    )
    return sources.replacing(**tables)


def grade_year(sources: Sources, year: int, rules: PreviewRules) -> DataFrame:
    """Compute each school's average, grade and support status for `year` (`rules.year` or later)."""
    if year == rules.year:
        run = PreviewRun(sources, rules)
    else:
        year_rules = replace(rules, year=year, k8_prior_year=year - 1)
        run = LaterYearRun(get_sources_for_year(sources, year, rules), year_rules)
    return project(
        run.sharing("final_grades").final_grades, *_GRADE_COLUMNS, year=str(year)
    )


def with_support_streaks(grades: DataFrame) -> DataFrame:
    """Add consecutive `support_years` and an `exited` flag. A missing year resets the streak."""
    window = "OVER (PARTITION BY system, school ORDER BY year)"
    was_supported = (
        f"lag({null_unless('targeted_support = 1', 'year')}) {window} <=> year - 1"
    )
    streak_start = f"max({null_unless('NOT was_supported', 'year')}) {window}"
    return project(
        project(grades, "*", was_supported=was_supported),
        *grades.columns,
        support_years=f"IF(targeted_support = 1, year - {streak_start} + 1, 0)",
        exited="was_supported AND (final_grade IN ('A', 'B', 'C')) IS TRUE",
    )


def compute_source_checksums(sources: Sources, rules: PreviewRules) -> dict[int, str]:
    """Compute a checksum per year over the source rows first used in that year."""

    def hash_rows(df: DataFrame, first_use_expr: str) -> DataFrame:
        hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in df.columns)
        return project(
            df, first_use=first_use_expr, checksum=f"xxhash64({hash_inputs})"
        )

    hashed_sources = []
    for name in PreviewRun.SOURCES:
        df = sources[name]
        if name in _YEARLY_SOURCES:
            later_rows = sources[f"later_{name}"].filter(f"year > {rules.year}")
            hashed_sources.append(hash_rows(later_rows, "year"))
            df = df.filter(f"year <= {rules.year}")
        hashed_sources.append(hash_rows(df, str(rules.year)))
    # Sums of 22-bit chunks fit in 64 bits and are much faster than one high-precision decimal sum.
    chunk_sums = aggregate(
        union_by_name(hashed_sources),
        ["first_use"],
        high="sum(shiftright(checksum, 44))",
        middle=f"sum(shiftright(checksum, 22) & {2**22 - 1})",
        low=f"sum(checksum & {2**22 - 1})",
    )
    return {
        year: str((high << 44) + (middle << 22) + low)
        for year, high, middle, low in chunk_sums.collect()
    }


def multi_year_grade_history(
    spark: SparkSession,
    source_dir: str,
    output_dir: str = "",
    rules: PreviewRules = PREVIEW_RULES,
    regrade_from: int | None = None,
) -> DataFrame:
    """Incrementally load school grades and support streaks into a table partitioned by year.

    Stored years are left unchanged and only later years are appended. A warning is logged if a
    stored year's sources have changed; use `regrade_from` to recompute that year and all later ones.
    Backfilling a year also recomputes all later years, and changing the rules forces a full refresh.
    """
    sources = Sources(spark, source_dir)
    later_years = (
        sources["later_school_base"]
        .filter(f"year > {rules.year}")
        .select("year")
        .distinct()
    )
    years = [rules.year, *sorted(row.year for row in later_years.collect())]
    rules_hash = hashlib.sha256(repr(rules).encode()).hexdigest()
    checksums = compute_source_checksums(sources, rules)
    batch_ids = [f"{year} {rules_hash} {checksums.get(year)}" for year in years]

    path = f"{resolve_output_dir(spark, output_dir)}/grade_history"
    table = StoredTable(spark, path, _SCHEMA, partition_by="year")
    stored_ids = table.manifest().batches
    retained_ids = []
    for year, batch_id, stored_id in zip(years, batch_ids, stored_ids, strict=False):
        if not stored_id.startswith(f"{year} {rules_hash}") or (
            regrade_from and year >= regrade_from
        ):
            break
        if stored_id != batch_id:
            log.warning(
                "the sources of %d changed after it was graded; see regrade_from", year
            )
        retained_ids.append(stored_id)
    if len(retained_ids) == len(stored_ids) == len(years):
        return table.read()

    is_retained = is_in("year", years[: len(retained_ids)])
    jobs = (
        partial(grade_year, sources, year, rules) for year in years[len(retained_ids) :]
    )
    unchanged = table.read().filter(is_retained).select("year", *_GRADE_COLUMNS)
    history = with_support_streaks(
        union_by_name(run_concurrently(spark, lambda: unchanged, *jobs))
    )
    if not retained_ids or len(retained_ids) < len(stored_ids):
        return table.replace(history, retained_ids + batch_ids[len(retained_ids) :])
    table.append(history.filter(f"NOT {is_retained}"), batch_ids[len(retained_ids) :])
    return table.read()
