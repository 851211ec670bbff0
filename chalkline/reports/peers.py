"""Nearest-neighbour matching of schools by student demographics, for fair peer comparisons."""

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.rates import divide_half_up
from chalkline.models.expected_success import count_subgroup_tests
from chalkline.operators.frames import project
from chalkline.operators.neighbours import find_nearest_neighbours
from chalkline.rules import PREVIEW_RULES, PreviewRules
from chalkline.sources.tables import Sources
from chalkline.storage.scratch import settle
from chalkline.vocabulary import SCHOOL_KEY, UNDERSERVED_SUBGROUPS


def demographic_peer_schools(
    spark: SparkSession,
    source_dir: str,
    rules: PreviewRules = PREVIEW_RULES,
    n_peers: int = 10,
) -> DataFrame:
    """Return each school's most demographically similar peers, with their success rates.

    The features are the percentages of a school's tests in each underserved subgroup, rounded to one
    decimal. Peers come from the same pool, ranked by Euclidean distance with ties broken by school key.
    """
    sources = Sources(spark, source_dir)
    feature_exprs = {
        code: divide_half_up(f"1000L * tests_{code}", "valid_tests")
        for code in UNDERSERVED_SUBGROUPS
    }
    test_counts = count_subgroup_tests(
        sources["school_base"], sources["school_directory"], rules
    )
    school_features = settle(
        project(test_counts, *SCHOOL_KEY, "pool", "success_rate", **feature_exprs)
    )
    return project(
        find_nearest_neighbours(
            school_features, "pool", SCHOOL_KEY, UNDERSERVED_SUBGROUPS, n_peers
        ),
        *SCHOOL_KEY,
        "rank AS peer_rank",
        "pool",
        *(f"neighbour.{name} AS peer_{name}" for name in SCHOOL_KEY),
        "sqrt(squared_distance) / 10 AS distance",
        "success_rate",
        peer_success_rate="neighbour.success_rate",
    )
