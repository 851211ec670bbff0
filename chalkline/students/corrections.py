"""Change history of enrolment spans, pairing each correction with the version it replaced.

Districts resend a span for months. Its version at any time is the top-ranked row received so far,
ordered by most days and then most absences. A late correction can therefore change a student's
chronic absence status after the rates have been published.
"""

from pyspark.sql import DataFrame, SparkSession

from chalkline.operators.as_of import as_of_join, with_running_aggregates
from chalkline.operators.frames import aggregate, project
from chalkline.operators.joins import join_lookup, disable_broadcast
from chalkline.rules import PREVIEW_RULES, AttendanceRules, PreviewRules
from chalkline.sources.tables import Sources
from chalkline.storage.scratch import settle
from chalkline.students.attendance import SPAN_KEYS, select_k12_rows, is_chronic_expr
from chalkline.vocabulary import SCHOOL_KEY, STUDENT_SCHOOL_KEY

_COUNT_COLUMNS = ("isp_days", "n_absences")


def build_span_versions(attendance: DataFrame) -> DataFrame:
    """Return one row per span and `received_at` at which the span gets a new version.

    `version` and its predecessor, `replaced`, are structs of `isp_days` and `n_absences`.
    `replaced` is null for the first version.
    """
    best_version_expr = f"max(struct({', '.join(_COUNT_COLUMNS)}))"
    candidates = aggregate(
        select_k12_rows(attendance),
        [*SPAN_KEYS, "received_at"],
        version=best_version_expr,
    )
    with_previous = with_running_aggregates(
        candidates, SPAN_KEYS, "received_at", strict=True, replaced=("max", "version")
    )
    return with_previous.filter("replaced IS NULL OR version > replaced")


def build_status_history(versions: DataFrame, rules: AttendanceRules) -> DataFrame:
    """Compute the `chronic` status per student and school as of each span change."""
    delta_aggs = {
        f"more_{name}": f"sum(coalesce(version.{name}, 0L) - coalesce(replaced.{name}, 0L))"
        for name in _COUNT_COLUMNS
    }
    deltas = aggregate(versions, [*STUDENT_SCHOOL_KEY, "received_at"], **delta_aggs)
    running_aggs = {name: ("sum", f"more_{name}") for name in _COUNT_COLUMNS}
    totals = with_running_aggregates(
        deltas, STUDENT_SCHOOL_KEY, "received_at", **running_aggs
    )
    return project(
        totals,
        *STUDENT_SCHOOL_KEY,
        "received_at",
        chronic=is_chronic_expr(rules.absent_pct),
    )


def build_correction_history(
    attendance: DataFrame, rules: AttendanceRules
) -> DataFrame:
    """Return every span version change, with the student's status before and after it."""
    versions = settle(build_span_versions(attendance))
    corrected_keys = (
        versions.filter("replaced IS NOT NULL").select(*STUDENT_SCHOOL_KEY).distinct()
    )
    versions = settle(
        join_lookup(
            versions, disable_broadcast(corrected_keys), STUDENT_SCHOOL_KEY, "left_semi"
        )
    )
    statuses = settle(build_status_history(versions, rules))

    join_keys = [*STUDENT_SCHOOL_KEY, "received_at"]
    changes = join_lookup(
        versions.filter("replaced IS NOT NULL"), disable_broadcast(statuses), join_keys
    )
    for history, keys, alias in (
        (versions.select(*SPAN_KEYS, "received_at"), SPAN_KEYS, "earlier_version"),
        (statuses, STUDENT_SCHOOL_KEY, "earlier_status"),
    ):
        changes = as_of_join(
            settle(changes), history, keys, "received_at", alias, strict=True
        )
    return project(
        changes,
        *(*SCHOOL_KEY, "student_key", "grade", "begin_date", "end_date"),
        "received_at AS corrected_at",
        "earlier_version.received_at AS before_since",
        *(f"replaced.{name} AS {name}_before" for name in _COUNT_COLUMNS),
        "version.*",
        "earlier_status.chronic AS chronic_before",
        "chronic",
    )


def attendance_correction_history(
    spark: SparkSession, source_dir: str, rules: PreviewRules = PREVIEW_RULES
) -> DataFrame:
    """List each attendance correction with its previous version and the status before and after."""
    return build_correction_history(
        Sources(spark, source_dir)["attendance_spans"], rules.attendance
    )
