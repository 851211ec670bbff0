"""Operators on the `subgroup` column: renaming, membership, filling missing rows and precedence."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from chalkline.functions.expressions import (
    array_literal,
    literal,
    lookup,
    is_in,
    null_unless,
)
from chalkline.operators.frames import aggregate, project, update
from chalkline.vocabulary import (
    BHN_RACES,
    RACE_CODES,
    SCHOOL_KEY,
    SCHOOL_SUBGROUP_KEY,
    STANDARD_SUBGROUP_NAMES,
    SUPER_SUBGROUP,
    UNDERSERVED_SUBGROUPS,
    map_labels_to_names,
)

_IS_BHN = is_in("race", (RACE_CODES[code] for code in BHN_RACES))

# Membership predicate per subgroup, for student rows with a race code and the three status flags.
STUDENT_MEMBERSHIP = {
    "all": "true",
    "bhn": _IS_BHN,
    "ed": "is_ed",
    "swd": "is_swd",
    "el": "is_el",
    "super": f"{_IS_BHN} OR is_ed OR is_swd OR is_el",
    **{code: f"race = {literal(race)}" for code, race in RACE_CODES.items()},
}


def filter_and_rename_subgroups(
    df: DataFrame, names_by_label: Mapping[str, str]
) -> DataFrame:
    """Keep rows whose subgroup label is in `names_by_label`, and replace the label with its name."""
    filtered_df = df.filter(is_in("subgroup", names_by_label))
    return update(filtered_df, subgroup=lookup("subgroup", names_by_label))


def explode_subgroups(
    df: DataFrame, memberships: Iterable[tuple[str, str]]
) -> DataFrame:
    """Emit each row once for every (subgroup, condition) that it satisfies.

    Overlapping subgroups need only one scan, and a downstream aggregate combines the copies on the
    map side before the shuffle.
    """
    name_exprs = ", ".join(
        null_unless(condition, literal(name)) for name, condition in memberships
    )
    return project(df, "*", subgroup=f"explode(array({name_exprs}))").filter(
        "subgroup IS NOT NULL"
    )


def fill_missing_subgroups(df: DataFrame) -> DataFrame:
    """Ensure every school has a row for each reporting subgroup that occurs anywhere in `df`.

    `df` has one row per school and reporting subgroup, so at most twelve rows are collected per
    school. Added rows have nulls in all non-key columns.
    """
    value_cols = ", ".join(
        column for column in df.columns if column not in SCHOOL_SUBGROUP_KEY
    )
    schools_df = aggregate(
        df,
        SCHOOL_KEY,
        found=f"map_from_entries(collect_list(struct(subgroup, struct({value_cols}))))",
    )
    grid_df = project(
        schools_df,
        "*",
        subgroup=f"explode({array_literal(STANDARD_SUBGROUP_NAMES.values())})",
    )
    entries_df = project(grid_df, *SCHOOL_SUBGROUP_KEY, entry="found[subgroup]")
    subgroups_df = df.select("subgroup").distinct()
    # Safe to broadcast: there are at most twelve subgroup names.
    filtered_df = entries_df.join(
        subgroups_df.hint("broadcast"), "subgroup", "left_semi"
    )
    return project(filtered_df, *SCHOOL_SUBGROUP_KEY, "entry.*")


def select_underserved_rows(scores_df: DataFrame) -> DataFrame:
    """Select the rows for historically underserved subgroups, at most five per school.

    The super subgroup is a fallback for groups that are too small individually. It is dropped when
    more than one of the five rows has a `subgroup_average`.
    """
    subgroup_names = (
        *(STANDARD_SUBGROUP_NAMES[code] for code in UNDERSERVED_SUBGROUPS),
        SUPER_SUBGROUP,
    )
    underserved_df = project(
        scores_df.filter(is_in("subgroup", subgroup_names)),
        "*",
        n_averages="count(subgroup_average) OVER (PARTITION BY system, school)",
    )
    return underserved_df.filter(
        f"subgroup <> '{SUPER_SUBGROUP}' OR n_averages <= 1"
    ).drop("n_averages")
