"""Tests for physical plan properties that determine whether the jobs scale."""

import re
from statistics import median

import pytest

from chalkline.operators.frames import project, update
from chalkline.operators.intervals import merge_intervals
from chalkline.operators.ranking import with_percentiles
from chalkline.plans.preview.jobs import preview_hs_target_grades
from chalkline.rules import PREVIEW_RULES
from chalkline.sources.schemas import DEMOGRAPHIC_FLAGS
from chalkline.streaming.absence_alerts import find_alerts, first_reports
from chalkline.students import attendance, bands, corrections, demographics, proficiency
from chalkline.vocabulary import SCHOOL_KEY
from tests.support import get_physical_plan

STUDENT_JOBS = (
    attendance.school_chronic_absence_rates,
    proficiency.elpa_subgroup_counts,
    bands.student_band_moves,
)

# Spark's defaults, with the size thresholds scaled down to match the test data.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB",
}


@pytest.fixture
def configure(spark):
    original_conf = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    set_conf(original_conf)


@pytest.mark.parametrize("job", STUDENT_JOBS)
def test_student_jobs_avoid_python_udfs_and_student_broadcasts(spark, tiny_dir, job):
    plan = get_physical_plan(job(spark, tiny_dir))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)
    assert not re.search(r"BroadcastHashJoin \[[^\]]*student_key", plan)


def test_subgroup_aggregation_scans_once_without_shuffling_by_school(spark, tiny_dir):
    plan = get_physical_plan(attendance.school_chronic_absence_rates(spark, tiny_dir))
    assert len(re.findall(r"FileScan parquet \[[^\]]*isp_days", plan)) == 1
    *student_shuffles, final_shuffle = reversed(
        re.findall(r"Exchange hashpartitioning\((.*)", plan)
    )
    assert all("student_key" in keys for keys in student_shuffles)
    assert "subgroup" in final_shuffle and "partial_count" in plan


def test_span_dedup_partially_aggregates_before_single_shuffle(spark, tiny_dir):
    plan = get_physical_plan(attendance.attendance_span_dedup(spark, tiny_dir))
    operators = re.findall(
        r"- (Window|Exchange|HashAggregate|SortAggregate) ?[\[(h]", plan
    )
    assert operators == ["SortAggregate", "Exchange", "SortAggregate"]


def get_shuffle_partition_sizes(plan):
    """Yield the partition sizes in bytes for each shuffle in an executed plan."""
    if plan.nodeName() == "ShuffleQueryStage":
        yield list(plan.mapStats().get().bytesByPartitionId())
    if plan.nodeName().endswith("QueryStage"):
        yield from get_shuffle_partition_sizes(plan.plan())
    for index in range(plan.children().size()):
        yield from get_shuffle_partition_sizes(plan.children().apply(index))


@pytest.mark.parametrize("result", ["enrolments", "alerts", "corrections", "intervals"])
def test_placeholder_student_id_at_one_school_does_not_skew_partitions(
    spark, configure, result
):
    configure({"spark.sql.shuffle.partitions": "64"})
    spans = project(
        spark.range(0, 150_000, 1, 4),
        student_key="IF(id % 3 = 0, 0, id)",
        district_no="1L",
        school_no="student_key % 100",
        grade="'05'",
        ethnic_origin="'W'",
        instructional_program_num="1",
        begin_date="date_add(DATE '2015-08-03', pmod(hash(id, 1), 60))",
        end_date="date_add(DATE '2016-01-04', pmod(hash(id, 2), 60))",
        isp_days="pmod(hash(id, 3), 180)",
        cnt_total="pmod(hash(id, 4), 40)",
        received_at="timestamp_seconds(1440000000 + pmod(hash(id, 5), 30000000))",
    )
    calendars = project(
        spark.range(100), system="1L", school="id", instructional_days="180"
    )
    if result == "alerts":
        df = find_alerts(
            first_reports(attendance.select_k12_rows(spans)), calendars, 10
        )
    elif result == "corrections":
        # A task receives one row per key per hour, so scale the time range down with the row count.
        spans = update(
            spans, received_at="timestamp_seconds(unix_seconds(received_at) DIV 24)"
        )
        df = corrections.build_status_history(
            corrections.build_span_versions(spans), PREVIEW_RULES.attendance
        )
    elif result == "intervals":
        intervals = project(
            spans, "student_key", first_day="begin_date", last_day="end_date"
        )
        df = merge_intervals(intervals, ["student_key"])
    else:
        df = attendance.aggregate_enrolments(attendance.summarize_spans(spans))
    df.toArrow()
    shuffles = list(
        get_shuffle_partition_sizes(
            df._jdf.queryExecution().executedPlan().executedPlan()
        )
    )
    assert shuffles
    assert all(max(sizes) <= 2 * median(sizes) for sizes in shuffles)


def test_success_rates_prune_scan_and_reuse_partitioning(spark, tiny_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(preview_hs_target_grades(spark, tiny_dir))
    assert "school_name" not in plan and "received_at" not in plan
    assert "GreaterThanOrEqual(year,2015)" in plan
    assert plan.count("Exchange") == 3


def test_percentiles_sort_only_the_histogram(spark):
    scores = project(spark.range(1000), pool="id % 2", rate="id % 7")
    plan = get_physical_plan(with_percentiles(scores, ["pool"], percentile="rate"))
    assert re.search(r"Window.*HashAggregate.*Range", plan, re.DOTALL)
    assert plan.count("Window ") == 1


def test_skew_join_splits_hot_school_key_despite_downstream_aggregation(
    spark, configure
):
    configure(LARGE_DATA_CONF)
    spans = project(
        spark.range(60_000),
        student_key="id",
        district_no="1L",
        school_no="IF(id % 3 = 0, 0, id % 1000)",
        grade="'K'",
        ethnic_origin="'W'",
        **dict.fromkeys(("instructional_program_num", "isp_days", "cnt_total"), "1"),
        **dict.fromkeys(("begin_date", "end_date", "received_at"), "DATE '2016-01-04'"),
    )
    calendars = project(
        spark.range(1000), district_no="1L", school_no="id", instructional_days="1"
    )
    students = attendance.classify_enrolments(
        attendance.summarize_spans(spans), calendars, PREVIEW_RULES.attendance
    )
    rates = attendance.compute_absence_rates(students, SCHOOL_KEY)
    assert len(rates.toArrow()) == 1000
    assert "skew=true" in get_physical_plan(rates)


def test_skew_join_splits_hot_student_key(spark, configure):
    configure(LARGE_DATA_CONF)
    enrolments = project(
        spark.range(60_000), school="id", student_key="IF(id % 3 = 0, 0, id)"
    )
    flags = dict.fromkeys(DEMOGRAPHIC_FLAGS, "'Y'")
    extract = project(spark.range(60_000), student_key="id", **flags)
    joined = demographics.with_status_flags(
        enrolments, demographics.get_flagged_students(extract)
    )
    assert len(joined.toArrow()) == 60_000
    assert "skew=true" in get_physical_plan(joined)
