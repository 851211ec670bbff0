"""Quality filtering: two fixed thresholds, then robust outlier detection per language and source.

Text statistics differ between, say, German news and English forums, so each such cohort gets its
own robust fit, and documents too far from it are rejected. The text is scanned once; later stages
use only a few statistics per document.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from chalkline.functions.expressions import double, null_if
from chalkline.llm.batches import slice_batches
from chalkline.llm.robust_covariance import (
    chi_square_quantile,
    fit_cohorts,
    squared_distance,
)
from chalkline.llm.text_statistics import STATISTICS, compute_text_statistics
from chalkline.operators.frames import aggregate, project
from chalkline.operators.joins import join_lookup
from chalkline.storage.scratch import settle

# Maps each feature (a statistic transformed toward normality) to its minimum standard deviation.
FEATURES = {
    "ln(word_chars / n_words)": 0.05,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_letterless_words / n_words))": 0.08,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
}

_LANGUAGE_SOURCE_COHORT = "to_json(array(lang, source))"
_LANGUAGE_COHORT = "to_json(array(lang))"


@dataclass(frozen=True)
class QualitySettings:
    """Thresholds for the base checks and outlier detection.

    A text fails the base checks if it has fewer than `min_words` words or more than
    `max_repeat_pct` percent of them are in repeats. Other texts are compared with a fit to the most
    concentrated `coverage` fraction of their cohort, and are outliers beyond the distance enclosing
    `normal_share` of a normal distribution. A covariance estimate requires `min_cohort` distinct
    texts; smaller sources fall back to the language-level cohort.
    """

    min_words: int = 20
    max_repeat_pct: int = 30
    coverage: float = 0.75
    normal_share: float = 0.999
    min_cohort: int = 30


def evaluate_quality(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Run the quality checks on each row of `docs` (doc_id, text, lang, source).

    Returns doc_id, the `STATISTICS`, base_failed, kept, cohort (as JSON) and the Mahalanobis
    distance. The last two are null if the text fails the base checks, or if its language has too
    few texts, in which case it is kept. A distance exactly at the threshold is also kept.

    Null and empty texts have no words and fail. A null lang or source is treated as its own value.
    Long texts are neither truncated nor penalised for their length. Duplicate rows are all
    returned, but statistics are deduplicated before fitting so that copies cannot dominate the
    estimate. Other columns are ignored, and empty input returns no rows.
    """
    too_repetitive = f"100 * n_repeat_words > {settings.max_repeat_pct} * n_words"
    failed_expr = f"n_words < {max(settings.min_words, 1)} OR {too_repetitive}"
    features_sql = ", ".join(
        f"{expr} / {double(scale)}" for expr, scale in FEATURES.items()
    )
    doc_stats = project(settle(measure_documents(docs)), "*", base_failed=failed_expr)

    distinct_stats = (
        doc_stats.filter("NOT base_failed")
        .select("lang", "source", *STATISTICS)
        .distinct()
    )
    # Fewer cohorts per task means fewer partial moments to shuffle; large cohorts are still split.
    examples = settle(distinct_stats.hint("rebalance", "lang", "source"))
    cohorts = settle(_assign_cohorts(examples, settings.min_cohort))
    points = project(
        examples,
        x=f"array({features_sql})",
        cohort=f"explode(array({_LANGUAGE_SOURCE_COHORT}, {_LANGUAGE_COHORT}))",
    )
    points = settle(
        join_lookup(
            points, cohorts.select("cohort").distinct(), ["cohort"], "left_semi"
        )
    )
    fits = join_lookup(
        cohorts, fit_cohorts(points, len(FEATURES), settings.coverage), ["cohort"]
    )

    stats_with_fit = join_lookup(doc_stats, settle(fits), ["lang", "source"])
    max_distance = chi_square_quantile(settings.normal_share, len(FEATURES)) ** 0.5
    return project(
        project(
            stats_with_fit, "*", x=null_if("base_failed", f"array({features_sql})")
        ),
        "doc_id",
        *STATISTICS,
        "base_failed",
        cohort=null_if("base_failed", "cohort"),
        distance=f"sqrt({squared_distance(len(FEATURES))})",
        kept=f"NOT base_failed AND (distance > {double(max_distance)}) IS NOT TRUE",
    )


def measure_documents(docs: DataFrame) -> DataFrame:
    """Return doc_id, lang, source and `compute_text_statistics` per row, without a shuffle."""

    def compute_batch_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            metadata = {name: batch[name] for name in ("doc_id", "lang", "source")}
            yield pa.record_batch(metadata | compute_text_statistics(batch["text"]))

    string_casts = {name: f"string({name})" for name in ("lang", "source", "text")}
    stats_schema = ", ".join(f"{name} bigint" for name in STATISTICS)
    typed_docs = project(docs, doc_id="bigint(doc_id)", **string_casts)
    return typed_docs.mapInArrow(
        compute_batch_stats,
        f"doc_id bigint, lang string, source string, {stats_schema}",
    )


def _assign_cohorts(examples: DataFrame, min_size: int) -> DataFrame:
    """Map each (lang, source) to its most specific cohort with at least `min_size` rows, if any."""
    source_counts = aggregate(examples, ["lang", "source"], in_source="count(*)")
    counts = join_lookup(
        source_counts,
        aggregate(source_counts, ["lang"], in_language="sum(in_source)"),
        ["lang"],
    )
    cohort_expr = (
        f"IF(in_source >= {min_size}, {_LANGUAGE_SOURCE_COHORT}, {_LANGUAGE_COHORT})"
    )
    return project(
        counts.filter(f"in_language >= {min_size}"),
        "lang",
        "source",
        cohort=cohort_expr,
    )
