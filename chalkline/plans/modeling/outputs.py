"""Output specifications for the files published by a modeling run."""

from chalkline.operators.scoring import GRADE_COLUMNS, SUPPORT_COLUMNS, WEIGHT_COLUMNS
from chalkline.storage.outputs import Output, build_columns_ddl

ACCOUNTABILITY_FILE = Output(
    "modeling_accountability_file",
    """year string, system bigint, school bigint, subject string, subgroup string,
    system_name string, school_name string, pool string, designation_ineligible int,
    valid_tests_prior bigint, valid_tests bigint, pct_prof_adv_prior double, pct_prof_adv double,
    upper_bound_ci double, amo_target double, amo_target_4 double, pctile_rank double,
    growth_level string, growth_level_lag string""",
    sort_by=("system", "school", "subject", "subgroup", "year"),
    dated=True,
)
ELPA_INDICATOR = Output(
    "modeling_elpa_indicator",
    """system bigint, school bigint, subgroup string, valid_tests bigint, exit_count bigint,
    exit_denom double, growth_standard_denom bigint, met_growth_standard bigint,
    exit_percent double, grade_exit string, met_growth_percent double,
    grade_growth_standard string""",
)
ABSENTEEISM_INDICATOR = Output(
    "modeling_absenteeism_indicator",
    """system bigint, school bigint, subgroup string, enrolled int, pct_chronically_absent double,
    pct_chronically_absent_prior double, amo_target double, amo_target_4 double,
    lower_bound_ci double, grade_absenteeism string, grade_absenteeism_reduction string""",
)
READY_GRADUATE = Output(
    "modeling_ready_graduate",
    """system bigint, school bigint, subgroup string, grade_grad string, grade_grad_target string,
    act_grad_prior double, act_grad double, amo_target double, amo_target_4 double,
    grade_ready_grad string, grade_ready_grad_target string""",
)
SUBGROUP_GROWTH_QUINTILES = Output(
    "subgroup_growth_quintiles",
    """system bigint, school bigint, subgroup string, n_matched bigint, n_moved_up bigint,
    pct_moved_up double, pctile_rank double, grade_growth string""",
)
HEAT_MAP = Output(
    "modeling_heat_map",
    f"""system bigint, school bigint, subgroup string, pool string, designation_ineligible int,
    priority_grad boolean, {build_columns_ddl((*GRADE_COLUMNS, *WEIGHT_COLUMNS), "int")}, total_weight int,
    subgroup_average double""",
    dated=True,
)
FINAL_GRADES = Output(
    "modeling_final_grades",
    f"""system bigint, system_name string, school bigint, school_name string, pool string,
    designation_ineligible int, priority_grad boolean, achievement_average double,
    achievement_grade string, gap_closure_average double, gap_closure_grade string,
    overall_average double, {build_columns_ddl(SUPPORT_COLUMNS, "int")}, targeted_support int,
    final_grade string, title_1 int""",
    dated=True,
)

ALL_OUTPUTS = (
    ACCOUNTABILITY_FILE,
    ELPA_INDICATOR,
    ABSENTEEISM_INDICATOR,
    READY_GRADUATE,
    SUBGROUP_GROWTH_QUINTILES,
    HEAT_MAP,
    FINAL_GRADES,
)
