"""Registry of the batch jobs that read from a source directory, keyed by job name."""

from chalkline.ingest import rate_store, span_store
from chalkline.models import (
    absence_risk,
    elpa_exit,
    expected_success,
    school_effects,
    score_growth,
    shrinkage,
    value_added,
)
from chalkline.plans.modeling import jobs as modeling
from chalkline.plans.preview import history, reliability
from chalkline.plans.preview import jobs as preview
from chalkline.reports import (
    absence_cube,
    audits,
    districts,
    estimates,
    margins,
    outcomes,
    peers,
    placeholders,
    release,
    sensitivity,
    snapshots,
    untested,
)
from chalkline.students import (
    attendance,
    bands,
    concurrent,
    corrections,
    demographics,
    membership,
    panel,
    proficiency,
    transfers,
    withdrawals,
)

JOBS = {
    job.__name__: job
    for job in (
        preview.preview_achievement_grades,
        preview.preview_bottom_five,
        preview.preview_participation_subgroups,
        preview.preview_participation_schools,
        preview.preview_hs_growth_composites,
        preview.preview_growth_grades,
        preview.preview_absenteeism_targets,
        preview.preview_absenteeism_grades,
        preview.preview_grad_grades,
        preview.preview_ready_grad_grades,
        preview.preview_elpa_grades,
        preview.preview_heat_map,
        preview.preview_final_grades,
        preview.preview_full_run,
        history.multi_year_grade_history,
        reliability.preview_grade_reliability,
        preview.preview_subject_counts,
        preview.preview_success_rates,
        preview.preview_hs_target_grades,
        preview.preview_k8_percentile_change,
        preview.preview_subgroup_averages,
        preview.preview_targeted_support,
        preview.preview_blended_scores,
        modeling.modeling_accountability_file,
        modeling.modeling_elpa_indicator,
        modeling.modeling_absenteeism_indicator,
        modeling.modeling_ready_graduate,
        modeling.modeling_heat_map,
        modeling.modeling_final_grades,
        modeling.modeling_full_run,
        modeling.subgroup_growth_quintiles,
        modeling.modeling_grade_pools,
        modeling.modeling_subject_counts,
        modeling.modeling_success_rates,
        modeling.value_added_levels,
        modeling.modeling_absence_targets,
        modeling.modeling_grad_grades,
        modeling.modeling_achievement_grades,
        modeling.modeling_bottom_five,
        modeling.modeling_targeted_support,
        modeling.modeling_gap_closure,
        modeling.title_1_status,
        demographics.student_subgroup_flags,
        attendance.attendance_span_dedup,
        attendance.student_chronic_absence,
        attendance.school_chronic_absence_rates,
        proficiency.elpa_prior_scores,
        proficiency.elpa_current_records,
        proficiency.elpa_subgroup_counts,
        bands.student_band_moves,
        transfers.student_transfer_flows,
        concurrent.concurrent_enrolment_days,
        concurrent.concurrent_enrolment_periods,
        membership.monthly_membership,
        membership.classmate_absence_exposure,
        withdrawals.withdrawal_follow_ups,
        corrections.attendance_correction_history,
        panel.student_year_panel,
        span_store.upsert_attendance_spans,
        rate_store.refresh_success_rates,
        audits.audit_school_keys,
        audits.audit_subgroup_labels,
        audits.audit_test_counts,
        audits.audit_attendance_funnel,
        audits.audit_double_enrolment,
        audits.audit_delivered_targets,
        untested.audit_untested_students,
        placeholders.audit_placeholder_ids,
        peers.demographic_peer_schools,
        absence_cube.chronic_absence_cube,
        districts.district_state_chronic_absence,
        districts.district_state_success_gaps,
        districts.elpa_growth_by_absence,
        outcomes.publish_district_files,
        outcomes.district_grade_report,
        outcomes.failing_school_reasons,
        outcomes.grade_transitions,
        sensitivity.modeling_legacy_final_grades,
        sensitivity.custom_rule_set_grades,
        sensitivity.minimum_n_sensitivity,
        sensitivity.absence_rule_sensitivity,
        sensitivity.blend_weight_sensitivity,
        margins.bottom_five_borderline,
        margins.preview_grade_levers,
        snapshots.accountability_snapshot_diff,
        estimates.approx_quintile_cuts,
        estimates.approx_absence_quantiles,
        estimates.approx_student_headcounts,
        release.public_release_suppression,
        absence_risk.chronic_absence_risk_model,
        elpa_exit.elpa_exit_model,
        expected_success.expected_success_model,
        school_effects.school_effects_on_bands,
        score_growth.scale_score_growth,
        shrinkage.shrunken_success_rates,
        value_added.value_added_estimates,
    )
}
