"""Tests that rule sets are validated on construction."""

from dataclasses import replace

import pytest

from chalkline.rules import (
    MODELING_RULES,
    PREVIEW_RULES,
    RULE_SET_DIR,
    InvalidRulesError,
    GradeScale,
    load_rules,
    rules_from_dict,
)

K8_WEIGHTS = dict(MODELING_RULES.weights["K8"])


def test_rule_set_without_overrides_equals_base():
    assert rules_from_dict({"base": "preview"}) == PREVIEW_RULES
    assert rules_from_dict({"base": "modeling"}) == MODELING_RULES


def test_section_overrides_are_merged_by_field():
    rules = rules_from_dict(
        {"base": "modeling", "absence_scale": {"cuts": [5, 10, 15, 20]}}
    )
    assert rules.absence_scale == GradeScale((5, 10, 15, 20), lower_is_better=True)
    assert rules.differences(MODELING_RULES) == {"absence_scale"}


def test_written_model_reallocates_graduation_weight_to_readiness():
    rules = load_rules(RULE_SET_DIR / "written_model.json")
    assert rules.weights["HS"]["ready_grad"] == 25
    assert "grad" not in rules.weights["HS"]
    assert rules.support_subgroups == ("bhn", "ed", "swd", "el")


@pytest.mark.parametrize(
    "changes, message",
    [
        ({"grad_scale": {"cuts": [90, 95, 80, 67]}}, "not ordered"),
        ({"grad_scale": {"cuts": [95, 95, 80, 67]}}, "not ordered"),
        ({"absence_scale": {"cuts": [24, 17, 12, 8]}}, "not ordered"),
        ({"grad_scale": {"cuts": [95, 90, 80]}}, "four numeric"),
        ({"grad_scale": {"cuts": ["95", 90, 80, 67]}}, "four numeric"),
        ({"proficiency": {"exit_score": 50}}, "exit_score"),
        ({"proficiency": {"growth_standard": -0.7}}, "growth_standard"),
        ({"proficiency": {"exit_weight_tenths": []}}, "exit_weight_tenths"),
        ({"base": "preview", "attendance": {"absent_pct": -5}}, "absent_pct"),
        (
            {"base": "preview", "attendance": {"min_enrolled_pct": 50.5}},
            "min_enrolled_pct",
        ),
        ({"grad_scale": {"exclusive": "F"}}, "unknown letters"),
        ({"grad_scale": [95, 90, 80, 67]}, "must be an object"),
        ({"weights": {"K8": K8_WEIGHTS, "HS": {**K8_WEIGHTS, "grad": 5}}}, "total 100"),
        ({"weights": {"K8": K8_WEIGHTS, "HS": {"sports": 100}}}, "unknown indicator"),
        ({"weights": {"K8": K8_WEIGHTS}}, "cover pools"),
        ({"elpa_reallocation": {"achievement": 5}}, "without elpa"),
        ({"targets": {"percent": 20}}, "not ordered"),
        ({"support_subgroups": ["all"]}, "must be among"),
        ({"all_students_pct": 101}, "within 0-100"),
        ({"min_n": "30"}, "type int"),
        ({"minimum": 30}, "unknown rules"),
        ({"base": "other"}, "base must be"),
    ],
)
def test_invalid_rules_are_rejected(changes, message):
    with pytest.raises(InvalidRulesError, match=message):
        rules_from_dict({"base": "modeling", **changes})


def test_dataclass_replace_validates_rules():
    with pytest.raises(InvalidRulesError):
        replace(PREVIEW_RULES, min_n=0)
