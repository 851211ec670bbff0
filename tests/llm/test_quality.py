"""Test text statistics and the distributed MCD estimator against reference implementations."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from chalkline.llm.quality import evaluate_quality, measure_documents
from chalkline.llm.queries import quality_verdicts
from chalkline.llm.robust_covariance import (
    chi_square_quantile,
    fit_cohorts,
    fit_raw_mcd,
)
from chalkline.llm.text_statistics import STATISTICS
from chalkline.statements import build_statement
from tests.llm.support import (
    connect_corpus_db,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_results_equal, create_df, collect_by_key, rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"


def plain_statistics(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\v\f")]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        sum(not any(map(str.isalpha, token)) for token in tokens),
    )


def create_points_df(spark, **cohorts):
    records = [
        (name, point.tolist()) for name, points in cohorts.items() for point in points
    ]
    return create_df(spark, "cohort string, x array<double>", records).repartition(3)


def test_text_statistics_match_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "b ",
        "\n",
        "a\n",
        "\r\n",
        "é🙂",
        "\xa0",
        "\x1c",
        "\x00",
        "#|",
        "\v",
        "7 ",
    ]
    weights = [60, 9, *[1] * 10]
    texts = [
        "".join(rng.choices(fragments, weights, k=rng.randint(0, 60)))
        for _ in range(600)
    ]
    texts += [
        None,
        "",
        " \n\n",
        *["a " * 8] * 3,
        "a " * 9,
        f"{generate_text(1, 200_000)}\n" * 2,
    ]
    docs = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, None, None) for doc_id, text in enumerate(texts)],
    )
    result = collect_by_key(measure_documents(docs), "doc_id", *STATISTICS)
    assert result == dict(enumerate(map(plain_statistics, texts)))


def test_chi_square_quantiles_match_published_values():
    quantiles = [
        chi_square_quantile(*case) for case in ((0.95, 1), (0.5, 2), (0.999, 5))
    ]
    assert quantiles == pytest.approx([3.841, 1.386, 20.515], abs=1e-3)


def test_raw_mcd_matches_exhaustive_subset_search(spark):
    rng, cohorts = np.random.default_rng(2), {}
    for name in "abcde":
        cohorts[name] = rng.normal(size=(12, 2)) @ rng.normal(size=(2, 2)) * 100
        cohorts[name][:3] += rng.normal(size=(3, 2)) * 3000
    fits = collect_by_key(
        fit_raw_mcd(create_points_df(spark, **cohorts), 2, 0.75), "cohort", "fit"
    )
    for name, points in cohorts.items():
        best_subset = min(
            combinations(points, 9),
            key=lambda subset: np.linalg.det(np.cov(subset, rowvar=0)),
        )
        assert fits[name]["center"] == pytest.approx(np.mean(best_subset, axis=0))


def test_estimate_is_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(3)
    inliers = rng.normal(size=(8000, 3)) @ [[30, 20, 0], [0, 10, 5], [0, 0, 20]] + [
        5,
        -40,
        0,
    ]
    # Multivariate outliers: no single coordinate is extreme on its own.
    outliers = rng.normal(size=(2000, 3)) * 8 + [65, -85, 0]
    [(fit,)] = rows(
        fit_cohorts(create_points_df(spark, all=np.vstack([inliers, outliers])), 3),
        "fit",
    )
    whitened = (inliers - fit["center"]) @ np.reshape(fit["whitener"], (3, 3)).T
    assert whitened.mean(axis=0) == pytest.approx(0, abs=0.03)
    assert np.cov(whitened.T) == pytest.approx(np.eye(3), abs=0.08)


def test_quality_uses_per_source_baselines(spark):
    def generate_table_text(seed):
        return " | ".join(words(seed, 60 + seed))

    baseline_cases = [
        (generate_text(n, 60 + n), "en", "news", True) for n in range(200)
    ]
    baseline_cases += [(generate_table_text(n), "en", None, True) for n in range(40)]
    edge_cases = [
        *[(generate_table_text(77), "en", "news", False)] * 300,
        (generate_text(500), "en", None, False),
        (generate_text(501), "en", "rare", True),
        (generate_table_text(78), "en", "rare", False),
        (generate_table_text(79), None, "rare", True),
        (generate_text(502, 200_000), "en", "news", True),
        (generate_text(503, 19), "en", "news", False),
        (generate_text(503, 20), "en", "news", True),
        (f"{generate_text(504)} " * 2, "en", "news", False),
        ("", "en", "news", False),
        (None, None, None, False),
    ]
    records = [
        (doc_id, *case[:3]) for doc_id, case in enumerate(baseline_cases + edge_cases)
    ]
    records += [(None, generate_text(505), "en", "news")] * 2
    docs = with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, records))
    result = evaluate_quality(
        docs.selectExpr("*", "1 AS cohort", "1 AS x", "1 AS kept")
    ).toArrow()
    assert len(result) == len(records)
    expected = {
        doc_id: case[3] for doc_id, case in enumerate(baseline_cases + edge_cases)
    }
    assert collect_by_key(result, "doc_id", "kept") == expected | {None: True}
    assert set(result["cohort"].to_pylist()) == {
        '["en","news"]',
        '["en",null]',
        '["en"]',
        None,
    }


def test_empty_table(spark):
    assert rows(evaluate_quality(create_df(spark, DOCUMENTS_SCHEMA, []))) == []


def test_corpus_quality_matches_reference_sql_and_retains_good_documents(
    spark, small_dir
):
    conn = connect_corpus_db(small_dir)
    judged = quality_verdicts(spark, small_dir).toArrow()
    expected = conn.sql(build_statement("quality_statistics")).to_arrow_table()
    assert_results_equal(judged.select(expected.column_names), expected)
    retention_sql = """SELECT quality, avg(kept::INT) FROM judged JOIN labels USING (doc_id)
        WHERE NOT base_failed GROUP BY quality"""
    retention_rates = dict(conn.sql(retention_sql).fetchall())
    assert retention_rates[1] > 0.97 and retention_rates[0] < 0.6
