"""Tests of the shuffles, sorts and broadcasts that determine how far each job can scale."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from chalkline.ingest.span_store import SpanStore
from chalkline.models.school_effects import estimate_school_effects
from chalkline.operators.neighbours import find_nearest_neighbours
from chalkline.plans.preview import history
from chalkline.reports.districts import district_state_chronic_absence
from chalkline.rules import PREVIEW_RULES
from chalkline.sources.delimited import read_delimited
from chalkline.sources.tables import Sources
from chalkline.storage import merging
from chalkline.streaming import absence_alerts
from chalkline.streaming.chronic_absence import ChronicAbsence
from chalkline.students import attendance, concurrent
from chalkline.students.membership import classmate_absence_exposure, monthly_membership
from chalkline.students.panel import link_records
from chalkline.students.withdrawals import withdrawal_follow_ups
from tests.support import sort_rows, get_physical_plan, rows, source, write_sources


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written during a test."""
    plans = []

    def with_plan_capture(write):
        def wrapper(writer, *args, **kwargs):
            plans.append(get_physical_plan(writer._df))
            return write(writer, *args, **kwargs)

        return wrapper

    for name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
        )
    return plans


def find_student_shuffles(*plans):
    """Return the shuffle origin of each exchange whose partition keys include student_key."""
    return re.findall(
        r"Exchange hashpartitioning\(.*student_key.*\), (\w+)", "\n".join(plans)
    )


def get_map_side_sort_columns(df):
    """Return the columns carried through the map-side sort during span deduplication."""
    plan = df._jdf.queryExecution().executedPlan().executedPlan()
    while plan.children().size():
        if plan.nodeName() == "Sort":
            columns = list(plan.schema().fieldNames())
        plan = plan.children().head()
    return columns


def test_span_dedup_sorts_narrow_rows_and_preserves_values(spark, tmp_path):
    dates = (None, date.min, date(1969, 12, 31), date(1970, 1, 1), date.max)
    numbers = (None, 1 - 2**31, -1, 0, 2**31 - 1)
    columns = (
        "grade",
        "begin_date",
        "end_date",
        "isp_days",
        "instructional_program_num",
    )
    expected = [
        (grade, begin, end, isp_days, program_num, program_num or 0)
        for grade in ("K", "12")
        for begin, isp_days in zip(dates, numbers, strict=True)
        for end, program_num in zip(dates, numbers, strict=True)
    ]
    input_rows = [
        dict(zip((*columns, "cnt_total"), row, strict=True)) for row in expected
    ]
    source_dir = write_sources(tmp_path, attendance_spans=input_rows)
    spans_df = attendance.attendance_span_dedup(spark, source_dir)
    assert len(get_map_side_sort_columns(spans_df)) == 9
    assert rows(spans_df, *columns, "n_absences") == sort_rows(expected)


@pytest.mark.parametrize("small_batch_rows", [0, 100])
def test_span_batch_is_shuffled_once_and_again_for_flag_join(
    spark, tmp_path, written_plans, monkeypatch, small_batch_rows
):
    monkeypatch.setattr(merging, "SMALL_BATCH_ROWS", small_batch_rows)
    tables = source(spark, "school_calendars", [{}]), source(
        spark, "student_demographics", []
    )
    job = ChronicAbsence(spark, str(tmp_path), *tables)
    job.store(source(spark, "attendance_spans", [{}, dict(student_key=2)]), "0")
    written_plans.clear()
    job.store(source(spark, "attendance_spans", [dict(cnt_total=18)]), "1")
    # The join to the flags adds one shuffle per side.
    assert len(find_student_shuffles(*written_plans)) == 3
    job.compact()
    assert rows(job.result(), "n_students", "n_chronically_absent") == [(2, 1)] * 2


def test_neighbour_ranking_repartitions_without_broadcasts(spark, written_plans):
    points_df = spark.range(30).selectExpr("id", "0 AS pool", "id * id AS x")
    plan = get_physical_plan(
        find_nearest_neighbours(points_df, "pool", ["id"], ["x"], 2)
    )
    assert not any("Broadcast" in plan_text for plan_text in [*written_plans, plan])
    ranking_subplan = plan[plan.rindex("WindowGroupLimit") :]
    assert "REPARTITION_BY_NUM" in re.search("Exchange.*", ranking_subplan)[0]


def test_alert_dates_are_computed_only_from_relevant_reports(
    spark, tmp_path, monkeypatch
):
    find_alerts = absence_alerts.find_alerts
    captured_reports = []

    def find_alerts_spy(reports_df, *args):
        captured_reports.extend(rows(reports_df, "student_key", "n_absences"))
        return find_alerts(reports_df, *args)

    monkeypatch.setattr(absence_alerts, "find_alerts", find_alerts_spy)
    calendars_df = source(
        spark, "school_calendars", [{}, dict(school_no=2, instructional_days=10)]
    )
    job = absence_alerts.AbsenceAlerts(spark, str(tmp_path), calendars_df)
    input_rows = [
        dict(cnt_total=18),
        dict(cnt_total=18),
        dict(student_key=2, cnt_total=17),
    ]
    job.store(source(spark, "attendance_spans", input_rows), "0")
    assert (
        captured_reports
        == rows(job.result(), "student_key", "absences_final")
        == [(1, 18)]
    )


@pytest.mark.parametrize("name", ['Río, "A" ', "two\nlines", 'x"\n1,"y'])
def test_csv_is_split_into_partitions_unless_a_field_is_multiline(
    spark, tmp_path, name
):
    session = spark.newSession()
    path = tmp_path / "schools.csv"
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    escaped_name = name.replace('"', '""')
    lines = "".join(f'{school_id},"{escaped_name}"\n' for school_id in range(1000))
    path.write_text(f"school,school_name\n{lines}", encoding="utf-8")
    schools_df = read_delimited(session, str(path), "school bigint, school_name string")
    assert (schools_df.rdd.getNumPartitions() > 1) == ("\n" not in name)
    assert rows(schools_df) == sort_rows((school_id, name) for school_id in range(1000))


def test_panel_shuffles_records_once(spark, tmp_path):
    panel_df = link_records(
        Sources(spark, write_sources(tmp_path, attendance_spans=[{}]))
    )
    # The second shuffle is for the demographics table.
    assert find_student_shuffles(get_physical_plan(panel_df)) == [
        "REPARTITION_BY_NUM",
        "ENSURE_REQUIREMENTS",
    ]


def test_absence_exposure_builds_and_flags_stays_in_one_shuffle(
    spark, tmp_path, written_plans
):
    classmate_absence_exposure(spark, write_sources(tmp_path, attendance_spans=[{}]))
    assert find_student_shuffles(written_plans[1]) == ["REPARTITION_BY_NUM"]


def test_state_rollup_explodes_students_only_after_repartition(spark, tmp_path):
    source_dir = write_sources(tmp_path, attendance_spans=[{}], school_calendars=[{}])
    plan = get_physical_plan(district_state_chronic_absence(spark, source_dir))
    assert find_student_shuffles(plan) == ["REPARTITION_BY_NUM"]
    assert plan.rindex("Generate") < plan.rindex("Exchange")


def test_span_store_merges_batch_in_one_shuffle(spark, tmp_path, written_plans):
    SpanStore(spark, str(tmp_path)).merge(
        source(spark, "attendance_spans", [{}, {}]), "first"
    )
    assert [plan.count("Exchange") for plan in written_plans] == [1]


def test_school_effects_shuffle_students_only_into_bounded_partitions(
    spark, written_plans
):
    band_rows = [
        dict(student_key=n, year=2016, system=1, school=1, math_band=n) for n in (1, 3)
    ]
    effects_df = estimate_school_effects(source(spark, "student_bands", band_rows))
    assert set(find_student_shuffles(*written_plans)) == {"REPARTITION_BY_NUM"}
    assert rows(effects_df) == [(1, 1, 2, 2, 2.0)]


def test_checksums_are_exact_without_decimal_sums(spark, tmp_path, monkeypatch):
    aggregate, captured_dfs = history.aggregate, []

    def aggregate_spy(hashes_df, keys, **aggregations):
        captured_dfs.extend([hashes_df, aggregate(hashes_df, keys, **aggregations)])
        return captured_dfs[-1]

    monkeypatch.setattr(history, "aggregate", aggregate_spy)
    source_dir = write_sources(
        tmp_path, attendance_spans=[dict(student_key=n) for n in range(99)]
    )
    checksums = history.compute_source_checksums(
        Sources(spark, source_dir), PREVIEW_RULES
    )
    hashes_df, sums_df = captured_dfs
    assert checksums == {
        2017: str(sum(value for (value,) in rows(hashes_df, "checksum")))
    }
    assert "decimal" not in get_physical_plan(sums_df)


def test_concurrent_days_prune_received_at_and_ethnic_origin(
    spark, tmp_path, written_plans
):
    concurrent.concurrent_enrolment_days(
        spark, write_sources(tmp_path, attendance_spans=[{}])
    )
    assert not re.search("received_at|ethnic_origin", written_plans[0])


def test_concurrent_periods_prune_received_at_and_ethnic_origin(
    spark, tmp_path, written_plans
):
    concurrent.concurrent_enrolment_periods(
        spark, write_sources(tmp_path, attendance_spans=[{}])
    )
    assert not re.search("received_at|ethnic_origin", written_plans[0])


@pytest.mark.parametrize(
    "job",
    [concurrent.concurrent_enrolment_days, monthly_membership, withdrawal_follow_ups],
)
def test_spans_are_merged_into_stays_in_bounded_partitions(
    spark, tmp_path, written_plans, job
):
    job(spark, write_sources(tmp_path, attendance_spans=[{}]))
    assert find_student_shuffles(written_plans[0]) == ["REPARTITION_BY_NUM"]
    assert "Window" in written_plans[0]


def test_concurrent_days_handle_null_and_skewed_student_keys(spark, tmp_path):
    first_begin = date(2016, 5, 1)
    second_begin = date(2016, 5, 22)
    end = date(2016, 5, 31)
    spans = [
        dict(student_key=student, school_no=school, begin_date=begin)
        for student in [None, 1, *[0] * 6000]
        for school, begin in ((1, first_begin), (2, second_begin))
    ]
    source_dir = write_sources(tmp_path, attendance_spans=spans)
    assert rows(concurrent.concurrent_enrolment_days(spark, source_dir)) == sort_rows(
        (1, school, student, days, 10, second_begin, end, days - 5.0)
        for student in (None, 0, 1)
        for school, days in ((1, 31), (2, 10))
    )


def test_concurrent_periods_shuffle_students_only_into_bounded_partitions(
    spark, tmp_path, written_plans
):
    spans = [
        dict(school_no=school, begin_date=date(2016, 5, school)) for school in (1, 2)
    ]
    source_dir = write_sources(tmp_path, attendance_spans=spans)
    periods_df = concurrent.concurrent_enrolment_periods(spark, source_dir)
    assert (
        find_student_shuffles(*written_plans, get_physical_plan(periods_df))
        == ["REPARTITION_BY_NUM"] * 2
    )
    assert rows(periods_df) == [(1, date(2016, 5, 2), date(2016, 5, 31), 2)]
