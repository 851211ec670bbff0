"""Test counts for publication, suppressed so that no masked cell can be derived from the rest.

A cell is *sensitive* if it has few tests, or if its complement within all students is small.
Primary suppression of these cells is not enough, because grades sum to schools, schools to
districts, districts to the state and race groups to all students.

Complementary suppression is based on *swaps*. A swap moves a successful test between subgroups, two
grades and two entities (schools, districts or the state), changing both counts of some cells and
leaving all others, totals included, unchanged. A cell can be decremented only if it has a success
and retains at least one test. If every cell that a swap changes is masked, the release is identical
with and without the swap. Those cells therefore cannot be recovered from the totals, from counts
being non-negative integers, or from listed cells being non-empty. Each sensitive cell is assigned a
swap that masks few additional cells, in a fixed number of steps.

The guarantee covers exact recovery only. It does not bound how narrow a range a reader can infer,
nor what can be inferred from the super subgroup containing four others.
"""

from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.expressions import (
    case_when,
    lookup,
    null_unless,
    row_total,
    explode_records,
    total,
    null_if,
)
from chalkline.functions.rates import percent
from chalkline.operators.frames import aggregate, project, union_by_name, update
from chalkline.operators.joins import join_lookup
from chalkline.operators.scopes import expand_to_school_district_and_state
from chalkline.operators.subgroups import filter_and_rename_subgroups
from chalkline.sources.tables import Sources
from chalkline.storage.scratch import settle
from chalkline.vocabulary import (
    ALL_GRADES,
    BHN_RACES,
    ACT_SUBJECT,
    GRADUATION_SUBJECT,
    IS_GRADUATION_OR_ACT,
    MISSING_GRADE,
    RACE_CODES,
    SCHOOL_KEY,
    STANDARD_SUBGROUP_NAMES,
    map_labels_to_names,
)

# No totals span years or subjects. District rows have a null school, state rows a null system.
TABLE_KEYS = ("year", "subject")
ENTITY_KEYS = (*TABLE_KEYS, *SCHOOL_KEY)
ROW_KEYS = (*ENTITY_KEYS, "grade")
GRADE_PAIR_KEYS = ("grade", "other_grade")
SWAP_KEYS = (*GRADE_PAIR_KEYS, "subgroups")
COUNT_COLUMNS = ("tests", "successes")

# Encode all grades, including these two, as integers so large aggregations stay hash-based.
_MISSING_GRADE, _ALL_GRADES = 100, 101

# Composite subgroups and their components, in dependency order.
SUBGROUP_COMPONENTS = {
    "bhn": BHN_RACES,
    "all": ("bhn", *(race for race in RACE_CODES if race not in BHN_RACES)),
}

# Sets of subgroups are encoded as bitmasks. When a composite subgroup is reported without race
# groups, its unreported remainder is used in their place.
_SUBGROUP_BITS = {
    code: 1 << i
    for i, code in enumerate((*STANDARD_SUBGROUP_NAMES, "rest_of_bhn", "rest_of_all"))
}


def _to_bitmask(codes: Iterable[str]) -> int:
    return sum(_SUBGROUP_BITS[code] for code in codes)


def _bitmask_expr(conditions: dict[str, str]) -> str:
    return " + ".join(
        f"IF({condition}, {_SUBGROUP_BITS[code]}, 0)"
        for code, condition in conditions.items()
    )


# For each race, the subgroups affected by adding one test.
_ADDITION_MASKS = [
    *(_to_bitmask((race, "bhn", "all")) for race in (*BHN_RACES, "rest_of_bhn")),
    *(
        _to_bitmask((race, "all"))
        for race in (*SUBGROUP_COMPONENTS["all"][1:], "rest_of_all")
    ),
]
# (incremented, decremented) subgroup masks per swap: changing a status that is part of no total,
# exchanging one race for another, or moving a whole test. This is direction "up"; "down" reverses it.
_SUBGROUP_SWAPS = [
    *((_SUBGROUP_BITS[code], 0) for code in ("ed", "swd", "el", "super")),
    *(
        (first & ~second, second & ~first)
        for first, second in combinations(_ADDITION_MASKS, 2)
    ),
    *((addition, 0) for addition in _ADDITION_MASKS),
]
_OPPOSITE_DIRECTION = {"up": "down", "down": "up"}


def _pivot_school_counts(base_df: DataFrame) -> DataFrame:
    """Pivot to `tests_<subgroup>` and `successes_<subgroup>` columns, one row per school and grade.

    A composite subgroup that is missing, or smaller than the sum of its components, is replaced by
    that sum and flagged in the `adjusted` bitmask. Otherwise its shortfall could offset another
    row's unreported remainder and disclose that remainder through the totals.
    """
    code_by_label = map_labels_to_names(
        {code: code for code in STANDARD_SUBGROUP_NAMES}
    )
    counts_df = project(
        filter_and_rename_subgroups(base_df, code_by_label),
        *ENTITY_KEYS,
        "subgroup",
        tests=f"IF(subject = '{GRADUATION_SUBJECT}', grad_cohort, valid_tests)",
        successes=case_when(
            (f"subject = '{GRADUATION_SUBJECT}'", "grad_count"),
            (f"subject = '{ACT_SUBJECT}'", "n_21_and_above"),
            otherwise=row_total("n_prof", "n_adv", "n_on_track", "n_mastered"),
        ),
        grade=case_when(
            (IS_GRADUATION_OR_ACT, "12"),
            (f"grade = '{ALL_GRADES}'", str(_ALL_GRADES)),
            ("try_cast(grade AS INT) BETWEEN 0 AND 99", "try_cast(grade AS INT)"),
            otherwise=str(_MISSING_GRADE),
        ),
    )
    pivoted_df = aggregate(
        counts_df.filter(f"(tests > 0 OR successes > 0) AND grade <> {_ALL_GRADES}"),
        ROW_KEYS,
        **{
            f"{count_col}_{code}": total(null_unless(f"subgroup = '{code}'", count_col))
            for count_col in COUNT_COLUMNS
            for code in STANDARD_SUBGROUP_NAMES
        },
        adjusted="0",
    )
    for code, components in SUBGROUP_COMPONENTS.items():
        update_exprs = {
            f"{count_col}_{code}": row_total(
                *(f"{count_col}_{component}" for component in components)
            )
            for count_col in COUNT_COLUMNS
        }
        is_undercounted = (
            f"tests_{code} < {update_exprs[f'tests_{code}']}"
            f" OR tests_{code} = 0 AND successes_{code} < {update_exprs[f'successes_{code}']}"
        )
        update_exprs["adjusted"] = f"adjusted | {_SUBGROUP_BITS[code]}"
        pivoted_df = update(
            pivoted_df,
            **{
                name: f"IF({is_undercounted}, {expr}, {name})"
                for name, expr in update_exprs.items()
            },
        )
    return pivoted_df


def _build_release_rows(base_df: DataFrame, min_n: int) -> DataFrame:
    """Build the school rows and all their rollups, with subgroup bitmasks.

    The bitmasks flag subgroups that are `present`, can be decremented (`spare`) or are `sensitive`.
    """
    schools_df = _pivot_school_counts(base_df)
    grades_df = project(
        schools_df, "* EXCEPT (grade)", grade=f"explode(array(grade, {_ALL_GRADES}))"
    )
    agg_exprs = {
        name: f"sum({name})" for name in schools_df.columns if name not in ROW_KEYS
    }
    agg_exprs["adjusted"] = "bit_or(adjusted)"
    no_bhn_races, no_races = (
        f"{row_total(*(f'tests_{race}' for race in races))} = 0"
        for races in (
            BHN_RACES,
            RACE_CODES,
        )
    )
    is_present = {
        code: f"tests_{code} + successes_{code} > 0" for code in STANDARD_SUBGROUP_NAMES
    }
    can_decrement = {
        code: f"tests_{code} > 1 AND successes_{code} > 0"
        for code in STANDARD_SUBGROUP_NAMES
    }
    is_sensitive = {
        code: f"{is_present[code]} AND (tests_{code} < {min_n}"
        f" OR tests_all - tests_{code} BETWEEN 1 AND {min_n - 1})"
        for code in STANDARD_SUBGROUP_NAMES
    }
    is_present["rest_of_bhn"] = can_decrement["rest_of_bhn"] = (
        f"{no_bhn_races} AND {is_present['bhn']}"
    )
    is_present["rest_of_all"] = (
        f"{no_races} AND (tests_all > tests_bhn OR tests_all = 0)"
    )
    can_decrement["rest_of_all"] = "successes_all > successes_bhn"
    return project(
        aggregate(
            expand_to_school_district_and_state(grades_df),
            ["scope", *ROW_KEYS],
            **agg_exprs,
        ),
        "*",
        present=_bitmask_expr(is_present),
        spare=_bitmask_expr(can_decrement),
        sensitive=_bitmask_expr(is_sensitive),
    )


def _build_grade_pairs(release_df: DataFrame) -> DataFrame:
    """Build the grade pairs that each entity can swap between, with the feasible subgroup swaps.

    A school can move a test to or from its next grade, or add or drop one, which changes "All
    Grades". A swap is feasible for a district or the state if it is for any of its schools. The
    `up` and `down` arrays count those schools for each entry of `_SUBGROUP_SWAPS`.
    """
    # Each window partition holds one row per grade.
    grade_window = f"OVER (PARTITION BY {', '.join(ENTITY_KEYS)} ORDER BY grade)"
    adjacent_grades_df = project(
        release_df.filter(f"school IS NOT NULL AND grade <> {_ALL_GRADES}"),
        *ROW_KEYS,
        means="present + shiftleft(bigint(spare), 16)",
        next_grade=f"lead(grade) {grade_window}",
        next_means=f"lead(present + shiftleft(bigint(spare), 16)) {grade_window}",
    )
    # The "All Grades" total changes with its grade and never blocks a swap, so set all its bits.
    pair_records = [
        {
            "other_grade": "next_grade",
            "both_means": "means + shiftleft(next_means, 32)",
        },
        {"other_grade": str(_ALL_GRADES), "both_means": "means + shiftleft(-1L, 32)"},
    ]

    def count_feasible_expr(inc_mask: int, dec_mask: int) -> str:
        required_bits = (inc_mask | dec_mask | dec_mask << 16) + (
            (inc_mask | dec_mask | inc_mask << 16) << 32
        )
        return f"count_if(both_means & {required_bits} = {required_bits})"

    school_pairs_df = project(
        adjacent_grades_df, *ROW_KEYS, explode_records(pair_records)
    ).filter("other_grade IS NOT NULL")
    pairs_df = aggregate(
        expand_to_school_district_and_state(school_pairs_df),
        [*ROW_KEYS, "other_grade"],
        up=f"array({', '.join(count_feasible_expr(inc_mask, dec_mask) for inc_mask, dec_mask in _SUBGROUP_SWAPS)})",
        down=f"array({', '.join(count_feasible_expr(dec_mask, inc_mask) for inc_mask, dec_mask in _SUBGROUP_SWAPS)})",
    )
    sensitive_df = project(release_df, *ROW_KEYS, "sensitive")
    other_sensitive_df = project(
        release_df, *ENTITY_KEYS, other_grade="grade", other_sensitive="sensitive"
    )
    return join_lookup(
        join_lookup(pairs_df, sensitive_df, ROW_KEYS),
        other_sensitive_df,
        [*ENTITY_KEYS, "other_grade"],
    )


def _build_candidate_swaps(pairs_df: DataFrame) -> DataFrame:
    """Build an array of feasible swaps (cost, subgroups, up, down) per entity and grade pair.

    The cost counts the non-sensitive cells that a swap would mask. Cells for all students or all
    grades are the most read, so they cost more. A swap is also penalized if, lacking a partner, it
    would change district totals, and more heavily if it would change state totals.
    """
    enriched_df = pairs_df
    for scope, scope_keys in (("district", ["system"]), ("state", [])):
        join_keys = [*TABLE_KEYS, *scope_keys, *GRADE_PAIR_KEYS]
        totals_df = pairs_df.filter(
            "school IS NULL" if scope_keys else "system IS NULL"
        )
        enriched_df = join_lookup(
            enriched_df,
            project(totals_df, *join_keys, **{scope: "struct(up, down)"}),
            join_keys,
        )

    def has_partner_expr(outer_scope: str, inner_prefix: str) -> str:
        return " OR ".join(
            f"{direction}[i] > 0 AND {outer_scope}.{opposite}[i] > {inner_prefix}{opposite}[i]"
            for direction, opposite in _OPPOSITE_DIRECTION.items()
        )

    grade_cost, other_grade_cost = (
        f"(bit_count(subgroups & ~{sensitive_col} & {_to_bitmask(STANDARD_SUBGROUP_NAMES)})"
        f" + IF(subgroups & ~{sensitive_col} & {_SUBGROUP_BITS['all']} = 0, 0, 4))"
        for sensitive_col in ("sensitive", "other_sensitive")
    )
    scope_penalty = case_when(
        (has_partner_expr("district", ""), "0"),
        (
            has_partner_expr("state", "district."),
            "2",
        ),
        otherwise="100",
    )
    cost_expr = f"{grade_cost} + IF(other_grade = {_ALL_GRADES}, 3, 1) * {other_grade_cost} + {scope_penalty}"
    candidate_expr = (
        f"struct({cost_expr} AS cost, subgroups, up[i] > 0 AS up, down[i] > 0 AS down)"
    )
    affected_masks = ", ".join(
        str(inc_mask | dec_mask) for inc_mask, dec_mask in _SUBGROUP_SWAPS
    )
    feasible_candidate_expr = null_unless("up[i] + down[i] > 0", candidate_expr)
    candidate_array_expr = f"transform(array({affected_masks}), (subgroups, i) -> {feasible_candidate_expr})"
    passthrough_cols = (*ENTITY_KEYS, *GRADE_PAIR_KEYS, "sensitive", "other_sensitive")
    return project(
        enriched_df, *passthrough_cols, offers=f"array_compact({candidate_array_expr})"
    )


def _select_cheapest_swaps(candidates_df: DataFrame) -> DataFrame:
    """Select the lowest-cost swap for each of an entity's own sensitive cells."""
    pair_sides = [
        {"cell_grade": "grade", "cells": "sensitive"},
        {"cell_grade": "other_grade", "cells": "other_sensitive"},
    ]
    subgroup_bits = ", ".join(
        str(_SUBGROUP_BITS[code]) for code in STANDARD_SUBGROUP_NAMES
    )
    sensitive_cells_df = project(
        project(candidates_df, "*", explode_records(pair_sides)),
        "*",
        cell=f"explode(filter(array({subgroup_bits}), bit -> cells & bit <> 0))",
    )
    best_per_pair_df = project(
        sensitive_cells_df,
        "*",
        best="array_min(filter(offers, it -> it.subgroups & cell <> 0))",
    )
    # Use the same tie-breaker everywhere, so sibling entities tend to pick mutually protective swaps.
    sort_key = (
        "((best.cost * 256L + grade) * 256 + other_grade) * 65536 + best.subgroups"
    )
    return project(
        aggregate(
            best_per_pair_df,
            [*ENTITY_KEYS, "cell_grade", "cell"],
            choice=f"min({sort_key})",
        ).dropna(subset="choice"),
        *ENTITY_KEYS,
        grade="int(shiftright(choice, 24) & 255)",
        other_grade="int(shiftright(choice, 16) & 255)",
        subgroups="int(choice & 65535)",
    ).distinct()


def _aggregate_district_swaps(
    candidates_df: DataFrame, required_swaps_df: DataFrame
) -> DataFrame:
    """Aggregate requirements and available partners by district for each swap any entity requires.

    `n_schools` counts the schools requiring the swap, and `up` flags whether any of them supports
    that direction. `spare_up` is the cheapest other school that does, with its cost; likewise for
    down. `partner` is the school, if any, that keeps the swap within the district, and `is_masked`
    flags whether the district's totals are affected.
    """
    required_subgroups_df = aggregate(
        required_swaps_df,
        [*TABLE_KEYS, *GRADE_PAIR_KEYS],
        wanted="collect_set(subgroups)",
    )
    matching_candidates_df = project(
        join_lookup(
            candidates_df,
            required_subgroups_df,
            [*TABLE_KEYS, *GRADE_PAIR_KEYS],
            "inner",
        ),
        *ENTITY_KEYS,
        *GRADE_PAIR_KEYS,
        "inline(filter(offers, it -> array_contains(wanted, it.subgroups)))",
    )
    flagged_df = join_lookup(
        matching_candidates_df,
        project(required_swaps_df, "*", is_needed="true"),
        [*ENTITY_KEYS, *SWAP_KEYS],
    )
    direction_aggs, partner_aggs = {}, {}
    for direction in _OPPOSITE_DIRECTION:
        sort_key = (
            "shiftleft(bigint(cost), 48) + shiftrightunsigned(xxhash64(school), 16)"
        )
        sort_key = null_unless(
            f"{direction} AND is_needed IS NULL AND school IS NOT NULL", sort_key
        )
        direction_aggs[direction] = (
            f"count_if({direction} AND is_needed AND school IS NOT NULL) > 0"
        )
        partner_expr = f"struct(min_by(cost, {sort_key}) AS cost, min_by(school, {sort_key}) AS school)"
        partner_aggs[f"spare_{direction}"] = null_unless(
            f"count({sort_key}) > 0", partner_expr
        )
    districts_df = aggregate(
        flagged_df,
        [*TABLE_KEYS, "system", *SWAP_KEYS],
        n_schools="count_if(is_needed AND school IS NOT NULL)",
        for_itself="count_if(is_needed AND school IS NULL) > 0",
        own_cost=total(null_unless("school IS NULL", "cost")),
        **direction_aggs,
        **partner_aggs,
    )
    return project(
        districts_df,
        "*",
        is_lone="n_schools > 0 AND NOT (for_itself OR n_schools > 1 AND up AND down)",
        partner=case_when(
            (
                "is_lone",
                f"least({null_unless('up', 'spare_down')}, {null_unless('down', 'spare_up')})",
            ),
            ("for_itself AND n_schools = 0", "least(spare_up, spare_down)"),
        ),
        is_masked="for_itself OR is_lone AND partner IS NULL",
    )


def _find_swap_partners(districts_df: DataFrame) -> DataFrame:
    """Find the additional entities to mask so that every entity making a swap has a partner.

    A school's partner is another school in its district that supports the opposite direction,
    falling back to the district. A district's partner is another district, with one of its schools,
    falling back to the state.
    """
    agg_exprs = {}
    for direction in _OPPOSITE_DIRECTION:
        supports_direction = f"({direction} OR partner = spare_{direction}) IS TRUE"
        agg_exprs[direction] = f"bool_or(is_masked AND {supports_direction})"
        cost_expr = f"IF(is_masked, 0, own_cost) + IF({supports_direction}, 0, spare_{direction}.cost)"
        partner_expr = f"struct({cost_expr} AS cost, system, {null_if(supports_direction, f'spare_{direction}.school')} AS school)"
        for prefix, condition in (("masked", "is_masked"), ("open", "NOT is_masked")):
            agg_exprs[f"{prefix}_{direction}"] = (
                f"min({null_unless(f'{condition} AND {cost_expr} IS NOT NULL', partner_expr)})"
            )
    state_df = aggregate(
        districts_df,
        [*TABLE_KEYS, *SWAP_KEYS],
        n_masked="count_if(is_masked AND system IS NOT NULL)",
        for_itself="bool_or(for_itself AND system IS NULL)",
        **agg_exprs,
    )
    candidates = ", ".join(
        f"{null_unless(direction, f'open_{opposite}')}, {null_unless(f'{direction} AND n_masked > 1', f'masked_{opposite}')}"
        for direction, opposite in _OPPOSITE_DIRECTION.items()
    )
    needs_partner = "IF(for_itself, n_masked = 0, n_masked > 0 AND NOT (n_masked > 1 AND up AND down))"
    partners_df = project(
        state_df.filter(needs_partner),
        *TABLE_KEYS,
        *SWAP_KEYS,
        donor=f"IF(for_itself, least(open_up, open_down), least({candidates}))",
    )
    district_swap_keys = (*TABLE_KEYS, *SWAP_KEYS, "system")
    return union_by_name(
        [
            project(
                districts_df.filter("partner IS NOT NULL"),
                *district_swap_keys,
                "partner.school",
            ),
            project(districts_df.filter("is_masked"), *district_swap_keys),
            project(
                partners_df,
                *TABLE_KEYS,
                *SWAP_KEYS,
                "donor.system",
                school="explode(array(donor.school, NULL))",
            ),
        ]
    )


def plan_release(base_df: DataFrame, min_n: int) -> DataFrame:
    """Return all cells and totals with unmasked counts and `mask_reason`. Not safe to publish.

    The reason is "sensitive" (primary suppression), "protective" (complementary suppression) or
    null. The release is additive even where the source data is not: totals are recomputed from the
    grades, and all students and Black/Hispanic/Native American are at least the sum of their race
    groups. Cells that differ from the source rows as a result are flagged as `adjusted`. Cells with
    no tests or successes are dropped.
    """
    release_df = settle(_build_release_rows(base_df, min_n))
    candidates_df = settle(
        _build_candidate_swaps(settle(_build_grade_pairs(release_df)))
    )
    required_swaps_df = settle(_select_cheapest_swaps(candidates_df))
    swaps_df = union_by_name(
        [
            required_swaps_df,
            _find_swap_partners(
                settle(_aggregate_district_swaps(candidates_df, required_swaps_df))
            ),
        ]
    )
    suppression_masks_df = aggregate(
        project(
            swaps_df,
            *ENTITY_KEYS,
            "subgroups",
            grade="explode(array(grade, other_grade))",
        ),
        ROW_KEYS,
        hidden="bit_or(subgroups)",
    )
    unpivot_expr = explode_records(
        {
            "subgroup": f"'{name}'",
            "valid_tests": f"tests_{code}",
            "n_success": f"successes_{code}",
            "adjusted": f"adjusted & {_SUBGROUP_BITS[code]} <> 0",
            "mask_reason": case_when(
                (f"sensitive & {_SUBGROUP_BITS[code]} <> 0", "'sensitive'"),
                (f"hidden & {_SUBGROUP_BITS[code]} <> 0", "'protective'"),
            ),
        }
        for code, name in STANDARD_SUBGROUP_NAMES.items()
    )
    grade_labels = {_MISSING_GRADE: MISSING_GRADE, _ALL_GRADES: ALL_GRADES}
    labeled_df = update(
        join_lookup(release_df, suppression_masks_df, ROW_KEYS),
        grade=lookup("grade", grade_labels, "string(grade)"),
    )
    return project(labeled_df, "scope", *ROW_KEYS, unpivot_expr).filter(
        "valid_tests + n_success > 0"
    )


def public_release_suppression(
    spark: SparkSession, source_dir: str, min_n: int = 10
) -> DataFrame:
    """Return school, district and state counts and success rates, set to null where `masked`.

    An unmasked cell equals the sum of the source rows unless it is flagged as `adjusted`.
    """
    plan_df = plan_release(Sources(spark, source_dir)["school_base"], min_n)
    output_exprs = {
        "valid_tests": "valid_tests",
        "n_success": "n_success",
        "pct_success": percent("n_success", "valid_tests"),
        "adjusted": "adjusted",
    }
    return project(
        plan_df,
        "scope",
        *ROW_KEYS,
        "subgroup",
        masked="mask_reason IS NOT NULL",
        **{
            name: null_unless("mask_reason IS NULL", expr)
            for name, expr in output_exprs.items()
        },
    )
