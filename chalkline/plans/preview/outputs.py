"""Names and schemas of the output files published by a preview run."""

from chalkline.operators.scoring import GRADE_COLUMNS, SUPPORT_COLUMNS, WEIGHT_COLUMNS
from chalkline.storage.outputs import Output, build_columns_ddl
from chalkline.vocabulary import SCHOOL_SUBGROUP_KEY

PARTICIPATION_SUBGROUPS = Output(
    "preview_participation_subgroups",
    """system bigint, school bigint, subgroup string, enrolled bigint, tested bigint,
    participation_rate bigint, meet_95_participation int""",
)
PARTICIPATION_SCHOOLS = Output(
    "preview_participation_schools",
    "system bigint, school bigint, meet_all_participation int",
)
BOTTOM_FIVE = Output(
    "preview_bottom_five",
    """system bigint, school bigint, pool string, designation_ineligible int, valid_tests bigint,
    pct_on_mastered double, rank_om bigint, bottom_five int""",
)
ACHIEVEMENT_GRADES = Output(
    "preview_achievement_grades",
    """system bigint, school bigint, subgroup string, pct_on_mastered_prior double,
    pct_on_mastered double, upper_bound_ci double, amo_target double, amo_target_4 double,
    pctile_current double, pctile_prior double, grade_achievement_abs string,
    grade_achievement_target string, grade_achievement string""",
    sort_by=SCHOOL_SUBGROUP_KEY,
)
HS_GROWTH_COMPOSITES = Output(
    "preview_hs_growth_composites",
    """system bigint, school bigint, n_students bigint, estimate double, standard_error double,
    growth_index double, growth_level string""",
)
GROWTH_GRADES = Output(
    "preview_growth_grades",
    "system bigint, school bigint, growth_index double, grade_growth string",
)
ABSENTEEISM_TARGETS = Output(
    "preview_absenteeism_targets",
    """system bigint, school bigint, subgroup string, pct_ca_prior double, amo_target double,
    amo_target_4 double""",
)
ABSENTEEISM_GRADES = Output(
    "preview_absenteeism_grades",
    """system bigint, school bigint, subgroup string, n_students int, pct_ca_prior double,
    pct_ca double, lower_bound_ci double, amo_target double, amo_target_4 double,
    grade_absenteeism_abs string, grade_absenteeism_reduction string, grade_absenteeism string""",
)
GRAD_GRADES = Output(
    "preview_grad_grades",
    """system bigint, school bigint, subgroup string, grad_rate_prior double, grad_rate double,
    upper_bound_ci double, amo_target double, amo_target_4 double, grade_grad_abs string,
    grade_grad_target string, grade_grad string""",
)
READY_GRAD_GRADES = Output(
    "preview_ready_grad_grades",
    """system bigint, school bigint, subgroup string, act_grad_prior double, act_grad double,
    amo_target double, amo_target_4 double, grade_ready_grad_abs string,
    grade_ready_grad_target string, grade_ready_grad string""",
)
ELPA_GRADES = Output(
    "preview_elpa_grades",
    """system bigint, school bigint, subgroup string, pct_met_growth_standard double,
    grade_elpa string""",
)
HEAT_MAP = Output(
    "preview_heat_map",
    f"""system bigint, school bigint, subgroup string, pool string, designation_ineligible int,
    {build_columns_ddl(GRADE_COLUMNS, "double")}, grade_achievement_abs int, grade_achievement_target int,
    grade_grad_abs int, grade_grad_target int, grade_ready_grad_abs int,
    grade_ready_grad_target int, grade_absenteeism_abs int, grade_absenteeism_reduction int,
    {build_columns_ddl(WEIGHT_COLUMNS, "int")}, total_weight int, subgroup_average double""",
)
FINAL_GRADES = Output(
    "preview_final_grades",
    f"""system bigint, school bigint, pool string, designation_ineligible int, priority_grad int,
    {build_columns_ddl(GRADE_COLUMNS, "double")}, {build_columns_ddl(SUPPORT_COLUMNS, "int")}, targeted_support int,
    final_average double, final_grade string""",
)

ALL = (
    PARTICIPATION_SUBGROUPS,
    PARTICIPATION_SCHOOLS,
    BOTTOM_FIVE,
    ACHIEVEMENT_GRADES,
    HS_GROWTH_COMPOSITES,
    GROWTH_GRADES,
    ABSENTEEISM_TARGETS,
    ABSENTEEISM_GRADES,
    GRAD_GRADES,
    READY_GRAD_GRADES,
    ELPA_GRADES,
    HEAT_MAP,
    FINAL_GRADES,
)
