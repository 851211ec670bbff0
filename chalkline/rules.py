"""Rule sets: all thresholds, weights and lists that determine a grade.

Two versions ship as defaults, `MODELING_RULES` (2015) and `PREVIEW_RULES` (2017). Create a variant
with `dataclasses.replace` or load one from JSON with `load_rules`; both are validated on creation.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, is_dataclass, replace
from itertools import pairwise
from pathlib import Path
from typing import Any

from chalkline.vocabulary import INDICATORS, POOLS, SUPPORT_SUBGROUPS

RULE_SET_DIR = Path(__file__).parent / "rule_sets"
PASSING_LETTERS = "ABCD"


class InvalidRulesError(ValueError):
    """Raised when a rule set is inconsistent or references an unknown name."""


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise InvalidRulesError(message)


def _is_number(value: Any) -> bool:
    return isinstance(value, int | float) and not isinstance(value, bool)


def _table(entries: Mapping) -> Any:
    return field(default_factory=lambda: dict(entries))


@dataclass(frozen=True)
class GradeScale:
    """Cut-offs for A, B, C and D; a value that meets none of them is an F.

    Cut-offs are inclusive unless the letter is listed in `exclusive`.
    """

    cuts: tuple[float, ...]
    exclusive: str = ""
    lower_is_better: bool = False

    def __post_init__(self) -> None:
        _require(
            len(self.cuts) == len(PASSING_LETTERS) and all(map(_is_number, self.cuts)),
            f"a scale needs four numeric cut-offs, not {self.cuts}",
        )
        descending_cuts = self.cuts[::-1] if self.lower_is_better else self.cuts
        _require(
            all(upper > lower for upper, lower in pairwise(descending_cuts)),
            f"cut-offs {self.cuts} are not ordered from A to D",
        )
        _require(
            set(self.exclusive) <= set(PASSING_LETTERS),
            f"unknown letters in {self.exclusive!r}",
        )


@dataclass(frozen=True)
class ImprovementTargets:
    """A school's annual improvement target and stretch target, as percentages.

    A higher-is-better rate must close that percentage of its gap to 100 (`basis` "gap") or grow by
    that percentage of itself ("rate"). A lower-is-better rate must fall by that percentage of itself.
    """

    percent: float = 6.25
    stretch_percent: float = 12.5
    basis: str = "gap"

    def __post_init__(self) -> None:
        _require(
            0 <= self.percent <= self.stretch_percent <= 100, "targets are not ordered"
        )
        _require(self.basis in ("gap", "rate"), f"unknown target basis {self.basis!r}")


@dataclass(frozen=True)
class AttendanceRules:
    """The chronic absence threshold and the minimum enrolment for a student to be counted."""

    absent_pct: int = 10
    min_enrolled_pct: int = 50

    def __post_init__(self) -> None:
        for name, min_value in (("absent_pct", 1), ("min_enrolled_pct", 0)):
            value = getattr(self, name)
            is_valid = type(value) is int and min_value <= value <= 100
            _require(is_valid, f"{name} must be a whole percent within {min_value}-100")


@dataclass(frozen=True)
class ProficiencyRules:
    """Rules for evaluating English language proficiency (ELPA) records."""

    year: int = 2016
    exit_score: float = 5.0
    growth_standard: float = 0.7
    # Expected exits per record, in tenths, for 0, 1, 2, ... years in services. The last entry also
    # applies to longer or unknown durations.
    exit_weight_tenths: tuple[int, ...] = (2, 4, 6, 8, 10, 12)
    # Whether a record with a missing score, which cannot exit, still contributes its weight.
    weigh_incomplete: bool = True

    def __post_init__(self) -> None:
        _require(
            _is_number(self.exit_score) and 1 <= self.exit_score <= 6,
            "exit_score is not 1-6",
        )
        _require(
            _is_number(self.growth_standard) and 0 < self.growth_standard <= 5,
            "growth_standard must be above 0 and at most 5",
        )
        weights = self.exit_weight_tenths
        _require(
            bool(weights)
            and all(type(weight) is int and weight >= 0 for weight in weights),
            "exit_weight_tenths must list whole numbers from 0",
        )


@dataclass(frozen=True, kw_only=True)
class Rules:
    """Base class for both rule set versions. Weights and shares are integer percentages."""

    year: int
    # End-of-course subjects, keyed by the core subject they map to through grade 8.
    courses: Mapping[str, tuple[str, ...]]
    ready_grad_scale: GradeScale
    ready_grad_subgroup_scale: GradeScale
    elpa_growth_scale: GradeScale
    # Minimum total weight, by pool, for a subgroup's average to count toward targeted support.
    support_min_weight: Mapping[str, int]

    min_n: int = 30
    elpa_min_n: int = 10
    confidence_z: float = 1.96
    targets: ImprovementTargets = ImprovementTargets()
    grad_scale: GradeScale = GradeScale((95, 90, 80, 67))
    final_scale: GradeScale = GradeScale((3, 2, 1, 0), exclusive="ABC")
    weights: Mapping[str, Mapping[str, int]] = _table(
        {
            "K8": {"achievement": 45, "growth": 35, "absenteeism": 10, "elpa": 10},
            "HS": {
                "achievement": 30,
                "growth": 25,
                "grad": 5,
                "ready_grad": 20,
                "absenteeism": 10,
                "elpa": 10,
            },
        }
    )
    # How the ELPA weight is reallocated when a row has no ELPA points.
    elpa_reallocation: Mapping[str, int] = _table({"achievement": 5, "growth": 5})
    all_students_pct: int = 60
    lowest_pct: int = 5
    # Subgroups whose flag puts the whole school on targeted support.
    support_subgroups: tuple[str, ...] = SUPPORT_SUBGROUPS

    def __post_init__(self) -> None:
        _require(
            self.min_n >= 1 and self.elpa_min_n >= 1, "minimum sizes must be positive"
        )
        _require(
            0 <= self.all_students_pct <= 100, "all_students_pct must be within 0-100"
        )
        _require(0 <= self.lowest_pct <= 100, "lowest_pct must be within 0-100")
        _require(
            set(self.support_subgroups) <= set(SUPPORT_SUBGROUPS),
            f"support_subgroups must be among {SUPPORT_SUBGROUPS}",
        )
        for name in ("weights", "support_min_weight"):
            _require(
                set(getattr(self, name)) == set(POOLS),
                f"{name} must cover pools {POOLS}",
            )
        for pool, weights in self.weights.items():
            self._check_weights(pool, weights)

    def _check_weights(self, pool: str, weights: Mapping[str, int]) -> None:
        _require(
            set(weights) <= set(INDICATORS), f"{pool} weights name an unknown indicator"
        )
        _require(
            all(isinstance(weight, int) and weight > 0 for weight in weights.values()),
            f"{pool} weights must be positive whole percents",
        )
        _require(sum(weights.values()) == 100, f"{pool} weights do not total 100")
        reallocated = sum(
            self.elpa_reallocation.get(name, 0) for name in weights if name != "elpa"
        )
        _require(
            reallocated == weights.get("elpa", 0),
            f"{pool} weights do not total 100 without elpa",
        )

    @property
    def core_by_course(self) -> dict[str, str]:
        """Mapping from each end-of-course subject to its core subject."""
        return {
            course: core for core, courses in self.courses.items() for course in courses
        }

    def differences(self, other: "Rules") -> set[str]:
        """Return the names of the fields that differ in `other`, a rule set of the same version."""
        return {
            f.name
            for f in fields(self)
            if getattr(self, f.name) != getattr(other, f.name)
        }


@dataclass(frozen=True, kw_only=True)
class ModelingRules(Rules):
    """The first version, which ranks achievement statewide and scores gap closure separately."""

    year: int = 2015
    courses: Mapping[str, tuple[str, ...]] = _table(
        {
            "Math": ("Algebra I", "Algebra II"),
            "ELA": ("English I", "English II", "English III"),
            "Science": ("Biology I", "Chemistry"),
        }
    )
    ready_grad_scale: GradeScale = GradeScale((50, 40, 30, 25))
    ready_grad_subgroup_scale: GradeScale = GradeScale((50, 40, 30, 25))
    elpa_growth_scale: GradeScale = GradeScale((70, 60, 45, 30))
    support_min_weight: Mapping[str, int] = _table({"K8": 100, "HS": 100})

    # First year included in the multi-year success rate.
    first_year: int = 2014
    high_school_cohort: int = 30
    quintile_scale: GradeScale = GradeScale((80, 60, 40, 20))
    absence_scale: GradeScale = GradeScale((8, 12, 17, 24), lower_is_better=True)
    elpa_exit_scale: GradeScale = GradeScale((36, 24, 12, 6))
    score_scale: GradeScale = GradeScale((3, 2, 1, 0), exclusive="ABCD")
    proficiency: ProficiencyRules = ProficiencyRules()
    safe_harbor_levels: tuple[str, ...] = ("Level 4", "Level 5")
    # Schools that changed district since the prior year: (old district, new district, schools).
    district_moves: tuple[tuple[int, int, tuple[int, ...]], ...] = (
        (792, 793, (1, 5, 6, 195)),
        (792, 794, (3, 7, 20, 25, 30, 33, 90, 95, 150, 155, 170)),
        (792, 795, (8, 55, 60, 63, 65, 168, 183, 190)),
        (792, 796, (70, 100, 109, 111, 160)),
        (792, 797, (116,)),
        (792, 798, (78, 123, 130, 133)),
    )

    # Compatibility flags that reproduce known bugs in previously published results.
    legacy_absence_targets: bool = False
    legacy_bottom_five_last: bool = False
    legacy_hispanic_label: bool = False

    def __post_init__(self) -> None:
        super().__post_init__()
        _require(self.first_year < self.year, "first_year must lie before year")


@dataclass(frozen=True, kw_only=True)
class PreviewRules(Rules):
    """The second version, with fixed achievement cut-offs, participation and minus grades."""

    year: int = 2017
    courses: Mapping[str, tuple[str, ...]] = _table(
        {
            "Math": (
                "Algebra I",
                "Algebra II",
                "Geometry",
                "Integrated Math I",
                "Integrated Math II",
                "Integrated Math III",
            ),
            "ELA": ("English I", "English II", "English III"),
            "Science": ("Biology I", "Chemistry"),
        }
    )
    ready_grad_scale: GradeScale = GradeScale((40, 30, 25, 16))
    ready_grad_subgroup_scale: GradeScale = GradeScale((40, 30, 25, 16))
    elpa_growth_scale: GradeScale = GradeScale((60, 50, 40, 25))
    support_min_weight: Mapping[str, int] = _table({"K8": 60, "HS": 70})

    # The tests changed in 2016 and grades 3-8 have no results that year, so K8 uses an earlier year.
    new_tests_year: int = 2016
    k8_prior_year: int = 2015
    min_participation: int = 95
    achievement_scale: GradeScale = GradeScale((50, 45, 35, 25))
    percentile_change_scale: GradeScale = GradeScale((10, 0, -2, -10), exclusive="B")
    # Staying at or above this percentile earns a B, since there is no room left to improve.
    top_percentile: int = 95
    growth_index_scale: GradeScale = GradeScale((2, 1, -1, -2))
    k8_absence_scale: GradeScale = GradeScale((6, 9, 13, 20), lower_is_better=True)
    hs_absence_scale: GradeScale = GradeScale((10, 14, 20, 30), lower_is_better=True)
    attendance: AttendanceRules = AttendanceRules()

    def __post_init__(self) -> None:
        super().__post_init__()
        _require(self.k8_prior_year < self.year, "k8_prior_year must lie before year")


MODELING_RULES = ModelingRules()
PREVIEW_RULES = PreviewRules()
_BASE_RULE_SETS = {"modeling": MODELING_RULES, "preview": PREVIEW_RULES}


def rules_from_dict(config: Mapping[str, Any]) -> Rules:
    """Build a rule set from the defaults named by "base", applying the other keys as overrides."""
    overrides = dict(config)
    base_name = overrides.pop("base", None)
    _require(
        base_name in _BASE_RULE_SETS,
        f"base must be one of {sorted(_BASE_RULE_SETS)}, not {base_name!r}",
    )
    return _apply_overrides(_BASE_RULE_SETS[base_name], overrides)


def load_rules(path: str | Path) -> Rules:
    """Load a rule set from a JSON file in the format accepted by `rules_from_dict`."""
    return rules_from_dict(json.loads(Path(path).read_text(encoding="utf-8")))


def _apply_overrides(current: Any, overrides: Any, name: str = "the rule set") -> Any:
    """Apply JSON overrides, merging dataclasses recursively and replacing other values entirely."""
    if is_dataclass(current):
        _require(isinstance(overrides, Mapping), f"{name} must be an object")
        unknown_keys = set(overrides) - {f.name for f in fields(current)}
        _require(not unknown_keys, f"unknown rules in {name}: {sorted(unknown_keys)}")
        updated_fields = {
            key: _apply_overrides(getattr(current, key), override, key)
            for key, override in overrides.items()
        }
        return replace(current, **updated_fields)
    value = _to_immutable(overrides)
    is_valid_type = (
        _is_number(value)
        if isinstance(current, float)
        else type(value) is type(current)
    )
    _require(
        is_valid_type,
        f"{name} must be of type {type(current).__name__}, not {overrides!r}",
    )
    return value


def _to_immutable(value: Any) -> Any:
    if isinstance(value, list):
        return tuple(map(_to_immutable, value))
    if isinstance(value, Mapping):
        return {key: _to_immutable(item) for key, item in value.items()}
    return value
