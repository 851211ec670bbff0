"""Key columns, subgroup names and subject names shared by all jobs."""

from collections.abc import Iterable, Mapping

# School numbers are not unique across districts ("systems"), so schools need a composite key.
SCHOOL_KEY = ("system", "school")
SCHOOL_SUBGROUP_KEY = (*SCHOOL_KEY, "subgroup")
STUDENT_SCHOOL_KEY = ("student_key", *SCHOOL_KEY)
NAME_COLUMNS = ("system_name", "school_name")

# Grouping key and aggregate expressions for test counts.
CELL_KEY = ("year", *SCHOOL_KEY, "subject", "subgroup")
COUNT_AGGREGATES = {"valid_tests": "sum(valid_tests)", "n_success": "sum(n_success)"}

POOLS = ("HS", "K8")
INDICATORS = ("achievement", "growth", "grad", "ready_grad", "absenteeism", "elpa")

# The twelve reporting subgroups, keyed by the code used in rules and column names.
STANDARD_SUBGROUP_NAMES = {
    "all": "All Students",
    "bhn": "Black/Hispanic/Native American",
    "ed": "Economically Disadvantaged",
    "swd": "Students with Disabilities",
    "el": "English Learners",
    "super": "Super Subgroup",
    "black": "Black or African American",
    "hispanic": "Hispanic",
    "native": "American Indian or Alaska Native",
    "hpi": "Native Hawaiian or Other Pacific Islander",
    "asian": "Asian",
    "white": "White",
}

# The modeling outputs abbreviate three of the names.
SHORT_SUBGROUP_NAMES = {
    **STANDARD_SUBGROUP_NAMES,
    "black": "Black",
    "native": "Native American",
    "hpi": "Hawaiian/Pacific Islander",
}

# Alternative subgroup labels used in the source data.
SUBGROUP_ALIASES = {
    "bhn": ("BHN",),
    "ed": ("ED",),
    "swd": ("SWD",),
    "el": (
        "English Learners with T1/T2",
        "English Language Learners with T1/T2",
        "English Language Learners",
        "EL/T1/T2",
    ),
    "super": ("Super",),
    "black": ("Black",),
    "native": ("Native American",),
    "hpi": (
        "HPI",
        "Hawaiian or Pacific Islander",
        "Native Hawaiian or Pacific Islander",
    ),
}

ALL_STUDENTS = STANDARD_SUBGROUP_NAMES["all"]
SUPER_SUBGROUP = STANDARD_SUBGROUP_NAMES["super"]
IS_ALL_STUDENTS = f"subgroup = '{ALL_STUDENTS}'"

# The historically underserved groups; the super subgroup is their union.
UNDERSERVED_SUBGROUPS = ("bhn", "ed", "swd", "el")
MAIN_SUBGROUPS = ("all", *UNDERSERVED_SUBGROUPS, "super")

# Race subgroups mapped to their ethnic origin codes in student records.
RACE_CODES = {
    "black": "B",
    "hispanic": "H",
    "native": "N",
    "hpi": "P",
    "asian": "A",
    "white": "W",
}
BHN_RACES = ("black", "hispanic", "native")

SUPPORT_SUBGROUPS = (*UNDERSERVED_SUBGROUPS, *RACE_CODES)

# Core subjects keyed by source label; RLA is the legacy name for ELA.
CORE_SUBJECTS = {"Math": "Math", "ELA": "ELA", "RLA": "ELA", "Science": "Science"}

# Subject values that represent standalone measures rather than state tests.
GRADUATION_SUBJECT = "Graduation Rate"
ACT_SUBJECT = "ACT Composite"
IS_GRADUATION_OR_ACT = f"(subject IN ('{GRADUATION_SUBJECT}', '{ACT_SUBJECT}'))"

# Special values of the grade column in test counts that do not identify a single grade.
ALL_GRADES = "All Grades"
MISSING_GRADE = "Missing Grade"

# Enrolment grades that count toward attendance; preschool is excluded.
HIGH_SCHOOL_GRADES = ("09", "10", "11", "12")
ENROLMENT_GRADES = (
    "K",
    "01",
    "02",
    "03",
    "04",
    "05",
    "06",
    "07",
    "08",
    *HIGH_SCHOOL_GRADES,
)


def map_labels_to_names(
    names: Mapping[str, str], codes: Iterable[str] = tuple(STANDARD_SUBGROUP_NAMES)
) -> dict[str, str]:
    """Map the standard label and aliases of each subgroup in `codes` to its name in `names`."""
    return {
        label: names[code]
        for code in codes
        for label in (STANDARD_SUBGROUP_NAMES[code], *SUBGROUP_ALIASES.get(code, ()))
    }
