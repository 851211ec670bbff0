"""Define the modeling pipeline steps and their dependencies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chalkline.plans.modeling import (
    absenteeism,
    accountability,
    achievement,
    elpa,
    grades,
    graduation,
    outputs,
    schools,
)
from chalkline.plans.run import Run, output_step, step
from chalkline.rules import ModelingRules
from chalkline.storage.scratch import settle
from chalkline.students import bands, proficiency

# Rule fields that affect only one indicator, or only how indicators are combined.
_ELPA_RULE_FIELDS = {
    "proficiency",
    "elpa_min_n",
    "elpa_exit_scale",
    "elpa_growth_scale",
    "legacy_hispanic_label",
}
_ABSENCE_RULE_FIELDS = {"absence_scale", "district_moves", "legacy_absence_targets"}
_GRADUATION_RULE_FIELDS = {
    "grad_scale",
    "ready_grad_scale",
    "ready_grad_subgroup_scale",
}
_SCORING_RULE_FIELDS = {
    "weights",
    "elpa_reallocation",
    "all_students_pct",
    "score_scale",
    "final_scale",
    "support_subgroups",
    "support_min_weight",
    "legacy_bottom_five_last",
}
_STEP_SPECIFIC_RULE_FIELDS = (
    _ELPA_RULE_FIELDS
    | _ABSENCE_RULE_FIELDS
    | _GRADUATION_RULE_FIELDS
    | _SCORING_RULE_FIELDS
)


class ModelingRun(Run):
    """A pipeline run that applies the modeling rules.

    If the sources include a `subgroup_growth` file, its grades replace the quintiles that would
    otherwise be computed from `student_bands`.
    """

    PREFIX = "modeling_"
    SOURCES = (
        "school_directory",
        "title_1_list",
        "school_base",
        "act_results",
        "value_added",
        "absence_counts",
        "student_demographics",
        "elpa_records",
        "student_bands",
    )
    OUTPUTS = outputs.ALL_OUTPUTS
    SETTLED = (
        "accountability_file",
        "heat_map",
        "elpa_indicator",
        "absenteeism_indicator",
        "subgroup_growth_quintiles",
    )
    UNAFFECTED_BY = {
        "accountability_file": _STEP_SPECIFIC_RULE_FIELDS,
        "bottom_five": _STEP_SPECIFIC_RULE_FIELDS,
        "subgroup_growth_quintiles": _STEP_SPECIFIC_RULE_FIELDS,
        "elpa_indicator": _STEP_SPECIFIC_RULE_FIELDS - _ELPA_RULE_FIELDS,
        "absenteeism_indicator": _STEP_SPECIFIC_RULE_FIELDS - _ABSENCE_RULE_FIELDS,
        "ready_graduate": _STEP_SPECIFIC_RULE_FIELDS - _GRADUATION_RULE_FIELDS,
    }

    rules: ModelingRules

    def source_names(self) -> Sequence[str]:
        if "subgroup_growth" not in self.sources.files:
            return self.SOURCES
        return [
            "subgroup_growth" if name == "student_bands" else name
            for name in self.SOURCES
        ]

    @property
    def directory(self) -> DataFrame:
        return self.sources["school_directory"]

    @step
    def grade_pools(self) -> DataFrame:
        return settle(
            schools.grade_pools(self.directory, self.sources["school_base"], self.rules)
        )

    @step
    def growth_levels(self) -> DataFrame:
        return schools.growth_levels(self.sources["value_added"], self.rules)

    @step
    def title_1_status(self) -> DataFrame:
        return schools.title_1_status(self.directory, self.sources["title_1_list"])

    @step
    def subject_counts(self) -> DataFrame:
        school_base_df = self.sources["school_base"]
        return accountability.subject_counts(school_base_df, self.directory, self.rules)

    @step
    def success_rates(self) -> DataFrame:
        return accountability.success_rates(
            self.subject_counts, self.sources["act_results"], self.directory, self.rules
        )

    @step
    def rates_with_targets(self) -> DataFrame:
        return accountability.with_targets(self.success_rates, self.rules)

    @output_step(outputs.ACCOUNTABILITY_FILE)
    def accountability_file(self) -> DataFrame:
        input_dfs = self.prepare("rates_with_targets", "grade_pools", "growth_levels")
        rates_df = accountability.with_school_attributes(*input_dfs)
        return accountability.with_percentile_rank(settle(rates_df))

    @step
    def achievement_grades(self) -> DataFrame:
        return achievement.achievement_grades(self.accountability_file, self.rules)

    @step
    def bottom_five(self) -> DataFrame:
        return settle(achievement.bottom_five(self.accountability_file, self.rules))

    @output_step(outputs.READY_GRADUATE)
    def ready_graduate(self) -> DataFrame:
        return graduation.ready_graduate(self.accountability_file, self.rules)

    @output_step(outputs.SUBGROUP_GROWTH_QUINTILES)
    def subgroup_growth_quintiles(self) -> DataFrame:
        if "subgroup_growth" in self.sources.files:
            return achievement.normalize_delivered_growth(
                self.sources["subgroup_growth"]
            )
        band_moves_df = bands.compute_band_moves(
            self.sources["student_bands"], self.rules.year
        )
        demographics_df = self.sources["student_demographics"]
        growth_df = achievement.subgroup_growth(
            band_moves_df, demographics_df, self.grade_pools, self.rules
        )
        return achievement.compute_growth_quintiles(settle(growth_df), self.rules)

    @step
    def absence_targets(self) -> DataFrame:
        return absenteeism.absence_targets(self.sources["absence_counts"], self.rules)

    @output_step(outputs.ABSENTEEISM_INDICATOR)
    def absenteeism_indicator(self) -> DataFrame:
        counts_df = self.sources["absence_counts"]
        return absenteeism.absenteeism_indicator(
            counts_df, self.absence_targets, self.rules
        )

    @output_step(outputs.ELPA_INDICATOR)
    def elpa_indicator(self) -> DataFrame:
        records_df = proficiency.get_current_records(
            self.sources["elpa_records"],
            self.rules.proficiency,
            self.sources["student_demographics"],
        )
        return elpa.elpa_indicator(
            proficiency.compute_subgroup_counts(records_df, self.rules), self.rules
        )

    @output_step(outputs.HEAT_MAP)
    def heat_map(self) -> DataFrame:
        indicator_dfs = self.prepare(
            "achievement_grades",
            "subgroup_growth_quintiles",
            "ready_graduate",
            "absenteeism_indicator",
            "elpa_indicator",
        )
        return grades.heat_map(*indicator_dfs, self.rules)

    @step
    def gap_closure(self) -> DataFrame:
        return grades.gap_closure(self.heat_map, self.rules)

    @step
    def targeted_support(self) -> DataFrame:
        return grades.compute_support_flags(
            *self.prepare("heat_map", "bottom_five"), self.rules
        )

    @output_step(outputs.FINAL_GRADES)
    def final_grades(self) -> DataFrame:
        upstream_steps = (
            "heat_map",
            "gap_closure",
            "bottom_five",
            "targeted_support",
            "title_1_status",
        )
        return grades.final_grades(
            *self.prepare(*upstream_steps), self.directory, self.rules
        )
