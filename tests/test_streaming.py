"""Check that streaming results are up to date after each batch and restarts do not double-count."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from chalkline.sources.tables import Sources
from chalkline.streaming.absence_alerts import AbsenceAlerts
from chalkline.streaming.chronic_absence import ChronicAbsence
from chalkline.streaming.closed_weeks import ClosedWeeks
from chalkline.streaming.elpa_growth import ElpaGrowth
from chalkline.streaming.job import read_feed
from chalkline.streaming.participation import ParticipationMonitor
from chalkline.streaming.silences import DistrictInactivityMonitor
from chalkline.streaming.timeliness import SubmissionTimeliness
from tests.support import (
    assert_results_equal,
    collect_by_key,
    received_after,
    rows,
    source,
    run_reference_sql,
    write_source,
)


class StreamingJobHarness:
    """Writes one input file at a time and processes each with a new job instance."""

    def __init__(self, spark, base_dir, table_name, job_class, *static_tables):
        self._new_job = lambda: job_class(spark, f"{base_dir}/state", *static_tables)
        self._read = lambda: read_feed(spark, table_name, f"{base_dir}/feed")
        self._paths = (f"{base_dir}/feed/{n}.parquet" for n in count())
        self._table = table_name

    def deliver(self, *records, stop_after=None):
        """Write `records` to a new input file, run the job and return its result.

        If given, `stop_after` maps a job to an (object, method name) pair. The first
        attempt fails right after that method returns, and the job is then restarted.
        """
        write_source(next(self._paths), self._table, records)
        if stop_after:
            job = self._new_job()
            _inject_failure_after(*stop_after(job))
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                job.catch_up(self._read())
        return self._new_job().catch_up(self._read())


def _inject_failure_after(target, method_name):
    original_method = getattr(target, method_name)

    def call_and_fail(*args):
        original_method(*args)
        raise InterruptedError

    setattr(target, method_name, call_and_fail)


def storing(job):
    return job, "store"


def test_corrections_retract_previous_counts(spark, tmp_path):
    calendars_df = source(spark, "school_calendars", [{}])
    demographics_df = source(
        spark, "student_demographics", [dict(student_key=1, directcertecondis="Y")]
    )
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        "attendance_spans",
        ChronicAbsence,
        calendars_df,
        demographics_df,
    )

    def process_batch(*records, **kwargs):
        result_df = harness.deliver(*records, **kwargs)
        return collect_by_key(
            result_df, "subgroup", "n_students", "n_chronically_absent"
        )

    assert process_batch(
        dict(isp_days=100, cnt_total=10, ethnic_origin="A"), dict(student_key=2)
    ) == {
        "All Students": (2, 1),
        "Asian": (1, 1),
        "Economically Disadvantaged": (1, 1),
        "White": (1, 0),
    }
    corrected_counts = process_batch(
        dict(cnt_total=10), stop_after=lambda job: (job._rates, "upsert")
    )
    assert corrected_counts == {
        "All Students": (2, 0),
        "Economically Disadvantaged": (1, 0),
        "White": (2, 0),
    }
    counts_after_retraction = process_batch(dict(isp_days=None), stop_after=storing)
    assert counts_after_retraction == {"All Students": (1, 0), "White": (1, 0)}


def test_late_record_updates_alert_without_duplicating_it(spark, tmp_path):
    calendars_df = source(
        spark, "school_calendars", [{}, dict(school_no=2, instructional_days=0)]
    )
    harness = StreamingJobHarness(
        spark, tmp_path, "attendance_spans", AbsenceAlerts, calendars_df
    )
    spring_start = date(2016, 1, 4)

    def process_batch(*records, **kwargs):
        result_df = harness.deliver(*records, **kwargs)
        return rows(result_df, "alerted_at", "absences_at_alert", "absences_final")

    assert (
        process_batch(*[dict(cnt_total=17)] * 2, dict(school_no=2, cnt_total=50)) == []
    )
    simultaneous_records = [
        dict(cnt_total=n, begin_date=spring_start, received_at=received_after(9))
        for n in (1, 5)
    ]
    assert process_batch(
        *simultaneous_records, dict(cnt_total=3, received_at=received_after(5))
    ) == [(received_after(9), 22, 22)]
    late_record = dict(cnt_total=18, received_at=received_after(2))
    assert process_batch(late_record, stop_after=storing) == [
        (received_after(2), 18, 23)
    ]


def test_newly_monitored_subject_includes_earlier_rows(spark, tmp_path):
    directory_df = source(spark, "school_directory", [{}])
    harness = StreamingJobHarness(
        spark, tmp_path, "school_base", ParticipationMonitor, directory_df
    )
    records = [dict(subgroup=label, enrolled=20, tested=18) for label in ("SWD", "ED")]
    assert rows(harness.deliver(*records)) == [(1, 1, None, None, 0, 0)]
    updated_df = harness.deliver(*records, stop_after=lambda job: (job, "_revise"))
    assert rows(updated_df) == [(1, 1, 90, "Economically Disadvantaged", 2, 2)]


def test_prior_score_can_arrive_late_and_be_retracted(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "elpa_records", ElpaGrowth)

    def process_score(year, score, **kwargs):
        record = dict(year=year, performancelevelcomposite=score)
        prior_only_record = dict(
            statestudentid=2, year=2015, performancelevelcomposite="3"
        )
        return rows(harness.deliver(record, prior_only_record, **kwargs))

    assert process_score(2016, "5.1") == [(1, Decimal("5.1"), None, None)]
    assert process_score(2015, "4.4", stop_after=storing) == [
        (1, Decimal("5.1"), Decimal("4.4"), True)
    ]
    assert process_score(2015, "NA") == [(1, Decimal("5.1"), None, None)]


def test_rows_are_counted_by_utc_week(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, "attendance_spans", SubmissionTimeliness
    )
    monday = datetime(2016, 3, 7, tzinfo=UTC)
    sunday = datetime(2016, 3, 6, 23, 59, tzinfo=UTC)
    end_date = date(2016, 2, 5)
    harness.deliver(dict(received_at=monday, end_date=end_date))
    result_df = harness.deliver(
        dict(received_at=sunday, end_date=end_date, grade="P3"),
        dict(received_at=monday, isp_days=None),
        stop_after=storing,
    )
    assert collect_by_key(
        result_df, "week_start", "n_rows", "n_late", "n_unusable"
    ) == {
        date(2016, 2, 29): (1, 0, 1),
        date(2016, 3, 7): (2, 1, 1),
    }


def test_stateful_stream_writes_one_file_per_bucket(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, "attendance_spans", SubmissionTimeliness
    )
    files = harness.deliver(
        *(dict(district_no=district_no) for district_no in range(200))
    ).inputFiles()
    assert len(files) == len({file.rpartition("/")[0] for file in files}) > 1


def test_inactivity_alert_is_raised_once_and_retracted_when_late_record_fills_gap(
    spark, tmp_path
):
    harness = StreamingJobHarness(
        spark, tmp_path, "attendance_spans", DistrictInactivityMonitor
    )

    def process_batch(*records, **kwargs):
        return rows(
            harness.deliver(*records, **kwargs).filter("system = 1").drop("system")
        )

    # Daylight saving time starts between days 7 and 14 in the Spark session time zone.
    week_apart_records = [
        dict(received_at=received_after(7)),
        *[dict(received_at=received_after(14), school_no=2)] * 2,
    ]
    first_burst = received_after(7), received_after(14), 3, 2
    assert process_batch(
        *week_apart_records, dict(district_no=2, received_at=received_after(21))
    ) == [(*first_burst, None)]
    past_timeout_record = dict(
        district_no=2, received_at=received_after(21) + timedelta(microseconds=1)
    )
    timed_out_bursts = process_batch(
        past_timeout_record, stop_after=lambda job: (job._notices, "upsert")
    )
    assert timed_out_bursts == [(*first_burst, received_after(21))]
    extended_bursts = process_batch(
        dict(received_at=received_after(20)),
        stop_after=lambda job: (job._districts, "revise"),
    )
    assert extended_bursts == [(received_after(7), received_after(20), 4, 2, None)]
    notices_df = DistrictInactivityMonitor(spark, f"{tmp_path}/state").notices()
    assert rows(notices_df) == [
        (1, received_after(21), "raised", 1),
        (1, received_after(21), "withdrawn", 2),
    ]


def test_bursts_from_out_of_order_and_compacted_batches_match_reference_sql(
    spark, tiny_dir, tmp_path
):
    Sources(spark, tiny_dir)["attendance_spans"].repartition(3).write.parquet(
        f"{tmp_path}/feed"
    )
    job = DistrictInactivityMonitor(spark, f"{tmp_path}/state")
    stream_df = read_feed(
        spark, "attendance_spans", f"{tmp_path}/feed", files_per_batch=1
    )
    job.start(stream_df, compact_every=2, availableNow=True).awaitTermination()
    assert len(job._cells.locations()) == 2
    assert_results_equal(job.result(), run_reference_sql(tiny_dir, "district_bursts"))
    raised_df, withdrawn_df = (
        job.notices().filter(f"event = '{event}'").select("system", "alerted_at")
        for event in ("raised", "withdrawn")
    )
    assert not withdrawn_df.isEmpty()
    assert_results_equal(
        raised_df.exceptAll(withdrawn_df),
        job.result().select(raised_df.columns).dropna(),
    )


def test_closed_weeks_are_finalized_and_evicted_from_state(spark, tmp_path):
    def process_batch(file_index, *records):
        write_source(
            f"{tmp_path}/feed/{file_index}.parquet", "attendance_spans", records
        )
        stream_df = read_feed(spark, "attendance_spans", f"{tmp_path}/feed")
        query = ClosedWeeks(spark, f"{tmp_path}/state").start(
            stream_df, availableNow=True
        )
        query.awaitTermination()
        [state_metrics] = query.lastProgress["stateOperators"]
        return (
            rows(ClosedWeeks(spark, f"{tmp_path}/state").result()),
            state_metrics["numRowsTotal"],
        )

    # Day 0 is a Tuesday, so its weekly window ends on day 6 and is finalized on day 20.
    monday = date(2016, 2, 29)
    assert process_batch(0, {}, {}, dict(received_at=received_after(19.9))) == ([], 2)
    assert process_batch(1, {}, dict(received_at=received_after(20))) == (
        [(1, monday, 3, 0)],
        2,
    )
    daily_records = (dict(received_at=received_after(day)) for day in range(21, 400))
    closed_weeks, n_open_weeks = process_batch(
        2, {}, dict(district_no=2), *daily_records
    )
    assert [row for row in closed_weeks if row[3]] == [
        (1, monday, 3, 1),
        (2, monday, 0, 1),
    ]
    assert len(closed_weeks) > 50 and n_open_weeks == 3
