"""Hour-bucketed as-of joins and running aggregates match a nested-loop reference."""

import random
from datetime import UTC, date, datetime, timedelta
from operator import le, lt

import pytest

from chalkline.operators.as_of import as_of_join, with_running_aggregates
from chalkline.rules import PREVIEW_RULES
from chalkline.students.corrections import build_correction_history
from chalkline.students.withdrawals import withdrawal_follow_ups
from tests.support import (
    create_df,
    collect_by_key,
    received_after,
    rows,
    source,
    write_sources,
)

EVENTS_SCHEMA = "id int, key int, time timestamp, value int"


def generate_events(seed):
    """Generate events on and adjacent to hour boundaries, before and after the Unix epoch."""
    rng = random.Random(seed)
    times = [
        datetime(1970, 1, 1, tzinfo=UTC) + timedelta(hours=hour, microseconds=micros)
        for hour in (-30, -1, 0, 1, 2, 900)
        for micros in (-1, 0, 1)
    ]
    choices = [None, *range(25)], [None, *times], [None, *range(9)]
    return [(event_id, *map(rng.choice, choices)) for event_id in range(400)]


def filter_history_as_of(history, key, time, strict):
    precedes = lt if strict else le
    return [
        row
        for row in history
        if row[1] == key and time and row[2] and precedes(row[2], time)
    ]


@pytest.mark.parametrize("strict", [False, True])
def test_running_aggregates_match_nested_loop(spark, strict):
    history, expected = generate_events(1), {}
    for event_id, key, time, _ in history:
        values = [
            row[3]
            for row in filter_history_as_of(history, key, time, strict)
            if row[3] is not None
        ]
        expected[event_id] = (sum(values), min(values)) if values else (None, None)
    aggregates = {"total": ("sum", "value"), "least": ("min", "value")}
    result = with_running_aggregates(
        create_df(spark, EVENTS_SCHEMA, history),
        ["key"],
        "time",
        strict=strict,
        **aggregates
    )
    assert collect_by_key(result, "id", *aggregates) == expected


@pytest.mark.parametrize("strict", [False, True])
def test_as_of_join_matches_nested_loop(spark, strict):
    left_events = generate_events(2)
    history = generate_events(3)
    expected = {}
    for event_id, key, time, _ in left_events:
        matches = sorted(
            (row[2], row[0]) for row in filter_history_as_of(history, key, time, strict)
        )
        expected[event_id] = matches[-1][1] if matches else None
    input_dfs = (
        create_df(spark, EVENTS_SCHEMA, records) for records in (left_events, history)
    )
    result = as_of_join(*input_dfs, ["key"], "time", "match", strict=strict)
    assert (
        collect_by_key(result.selectExpr("id", "match.id AS matched"), "id", "matched")
        == expected
    )


@pytest.mark.parametrize(
    ("forward", "strict", "hours"),
    [(True, False, None), (True, True, 1), (False, False, 1)],
)
def test_direction_and_tolerance_match_nested_loop(spark, forward, strict, hours):
    left_events = generate_events(4)
    history = generate_events(5)
    tolerance = hours and timedelta(hours=hours)
    sign, closest = (1, min) if forward else (-1, max)
    min_gap = timedelta(microseconds=strict)
    max_gap = tolerance or timedelta.max
    expected = {}
    for event_id, key, time, _ in left_events:
        candidates = [
            (row[2], row[0]) for row in history if row[1] == key and time and row[2]
        ]
        matches = [
            match
            for match in candidates
            if min_gap <= sign * (match[0] - time) <= max_gap
        ]
        expected[event_id] = closest(matches)[1] if matches else None
    input_dfs = (
        create_df(spark, EVENTS_SCHEMA, records) for records in (left_events, history)
    )
    options = {"strict": strict, "forward": forward, "tolerance": tolerance}
    result = as_of_join(*input_dfs, ["key"], "time", "match", **options)
    assert (
        collect_by_key(result.selectExpr("id", "match.id AS matched"), "id", "matched")
        == expected
    )


def test_withdrawal_follow_ups_match_hand_computed_results(spark, tmp_path):
    # Daylight saving time ends within the 30-day window.
    withdrawal_date = date(2015, 10, 15)

    def make_enrollment(student, school, days_later, **overrides):
        begin_date = withdrawal_date + timedelta(days_later)
        return dict(
            student_key=student, school_no=school, begin_date=begin_date, **overrides
        )

    spans = [
        *(
            dict(student_key=student, end_date=withdrawal_date)
            for student in range(1, 8)
        ),
        make_enrollment(1, 3, 1),
        make_enrollment(1, 2, 1),
        make_enrollment(2, 1, 30),
        make_enrollment(3, 2, 31),
        make_enrollment(4, 2, 0),
        make_enrollment(4, 3, 5),
        make_enrollment(5, 1, 1, grade="06"),
        make_enrollment(6, 2, -9, end_date=withdrawal_date),
        dict(student_key=8, end_date=date(2016, 5, 2)),
    ]
    result = withdrawal_follow_ups(
        spark, write_sources(tmp_path, attendance_spans=spans)
    )
    assert rows(
        result, "student_key", "school", "outcome", "next_school", "days_away"
    ) == [
        (1, 1, "moved", 2, 0),
        (2, 1, "returned", 1, 29),
        (3, 1, "unaccounted", None, None),
        (4, 1, "held_elsewhere", None, None),
        (6, 1, "unaccounted", None, None),
        (6, 2, "unaccounted", None, None),
        (7, 1, "unaccounted", None, None),
    ]


def test_correction_history_matches_hand_computed_results(spark):
    spring_span = dict(begin_date=date(2016, 1, 4))
    records = [
        dict(received_at=received_after(0), isp_days=None, cnt_total=3),
        *[dict(received_at=received_after(1), isp_days=50, cnt_total=5)] * 2,
        dict(received_at=received_after(2), isp_days=50, cnt_total=5),
        dict(received_at=received_after(3), isp_days=40, cnt_total=30),
        dict(received_at=received_after(4), isp_days=51, cnt_total=0),
        dict(received_at=received_after(4), isp_days=60, cnt_total=None),
        dict(spring_span, received_at=received_after(4), isp_days=40, cnt_total=9),
        dict(spring_span, received_at=received_after(5), isp_days=40, cnt_total=10),
        dict(received_at=received_after(6), isp_days=99, grade="P4"),
    ]
    result = build_correction_history(
        source(spark, "attendance_spans", records), PREVIEW_RULES.attendance
    )
    assert rows(result, *result.columns[6:]) == [
        (received_after(1), received_after(0), None, 3, 50, 5, None, True),
        (received_after(4), received_after(1), 50, 5, 60, 0, True, False),
        (received_after(5), received_after(4), 40, 9, 40, 10, False, True),
    ]
