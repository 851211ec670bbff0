"""Tests for file ingestion and upserts of late-arriving rows. All file contents are synthetic."""

import pytest
from chalkline.ingest.demographics_files import (
    summarize_flag_quality,
    load_demographics,
)
from chalkline.ingest.rate_store import SuccessRateStore, diff_rates
from chalkline.ingest.school_base_files import LAYOUTS, load_school_base
from chalkline.ingest.span_store import SpanStore, upsert_attendance_spans
from chalkline.rules import PREVIEW_RULES
from chalkline.sources.schemas import DEMOGRAPHIC_FLAGS, SchemaMismatchError
from chalkline.sources.tables import Sources
from chalkline.storage.merging import UpsertTable
from tests.support import (
    assert_results_equal,
    collect_by_key,
    rows,
    source,
    run_reference_sql,
)

ATTENDANCE_HEADER = (
    "GRADE,STUDENT KEY,DISTRICT NO,SCHOOL NO,INSTRUCTIONAL PROGRAM NUM,ETHNIC ORIGIN,BEGIN DATE,"
    "END DATE,ISP DAYS,CNT TOTAL,RECEIVED AT"
)


def deliver(path, *lines):
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path.parent)


def make_span_line(student_key, grade="05", school=1, days="90"):
    return f"{grade},{student_key},1,{school},1,W,2015-08-03,,{days},2,2016-03-01T00:00:00Z"


def test_demographics_reload_overwrites_table_unless_flag_column_is_missing(
    spark, tmp_path
):
    def write_extract(name, flags, *students):
        header = "\t".join(("student_key", *flags, "ed")).upper()
        lines = (
            "\t".join((str(key), *[value] * len(flags), "1")) for key, value in students
        )
        return deliver(tmp_path / name / "extract.tsv", header, *lines)

    source_dir = str(tmp_path / "sources")
    load_demographics(
        spark, write_extract("first", DEMOGRAPHIC_FLAGS, (1, "Y")), source_dir
    )
    records = [(2**40, value) for value in ("Y", "N", "N", "", " ", "y")]
    loaded_df = load_demographics(
        spark, write_extract("second", DEMOGRAPHIC_FLAGS, *records), source_dir
    )
    assert set(rows(loaded_df, "student_key")) == {(2**40,)}
    assert rows(summarize_flag_quality(loaded_df)) == sorted(
        (flag, 1, 2, 1, 2) for flag in DEMOGRAPHIC_FLAGS
    )

    with pytest.raises(SchemaMismatchError, match="p18"):
        load_demographics(
            spark, write_extract("third", DEMOGRAPHIC_FLAGS[:-1], (1, "Y")), source_dir
        )


def write_counts_file(path, columns, *records):
    lines = (
        ",".join(str(record.get(name, "")) for name in columns) for record in records
    )
    return deliver(path, ",".join(columns), *lines)


def test_school_base_reload_overwrites_only_reloaded_years(spark, tmp_path):
    source_dir = str(tmp_path / "sources")
    old_record = dict(year=2015, valid_tests=1, school_name='" Río, ""A""\nB "')
    new_records = [dict(year=2016, valid_tests=2), dict(year=2017, valid_tests=3)]
    input_dirs = {
        "old": write_counts_file(
            tmp_path / "old" / "a.csv", LAYOUTS["old"][::-1], old_record
        ),
        "new": write_counts_file(
            tmp_path / "new" / "a.csv", LAYOUTS["new"], *new_records
        ),
    }
    load_school_base(spark, input_dirs, source_dir)
    corrected_dir = write_counts_file(
        tmp_path / "fix" / "a.csv", LAYOUTS["new"], dict(year=2016, valid_tests=9)
    )
    loaded_df = load_school_base(spark, {"new": corrected_dir}, source_dir)
    expected = [(2015, 1, ' Río, "A"\nB '), (2016, 9, None), (2017, 3, None)]
    assert rows(loaded_df, "year", "valid_tests", "school_name") == expected

    with pytest.raises(SchemaMismatchError, match="unexpected columns"):
        load_school_base(spark, {"new": input_dirs["old"]}, source_dir)
    write_counts_file(
        tmp_path / "new" / "b.csv", (*LAYOUTS["new"][:-1], "n"), dict(year=2017)
    )
    with pytest.raises(Exception, match="header does not conform|missing columns"):
        load_school_base(spark, {"new": input_dirs["new"]}, source_dir)
    stored_df = Sources(spark, source_dir)["school_base"]
    assert rows(stored_df, "year", "valid_tests", "school_name") == expected


def test_later_batch_can_update_span_and_mark_it_unusable(spark, tmp_path):
    store = SpanStore(spark, str(tmp_path))

    def merge_batch(batch_id, **values):
        store.merge(source(spark, "attendance_spans", [values]), batch_id)
        return rows(store.spans(), "isp_days", "n_versions", "usable")

    assert merge_batch("a", isp_days=90, instructional_program_num=None) == [
        (90, 1, True)
    ]
    assert merge_batch("a", isp_days=90, instructional_program_num=None) == [
        (90, 1, True)
    ]
    assert merge_batch("b", isp_days=90) == [(90, 2, False)]
    assert merge_batch("c", isp_days=91) == [(91, 3, True)]
    assert merge_batch("d", isp_days=None) == [(91, 4, False)]


def test_interrupted_upsert_resumes_from_unfinished_batch(
    spark, tiny_dir, tmp_path, monkeypatch
):
    original_merge = SpanStore.merge

    def merge_then_interrupt(*args):
        original_merge(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SpanStore, "merge", merge_then_interrupt)
        upsert_attendance_spans(spark, tiny_dir, str(tmp_path))
    spans_df = upsert_attendance_spans(spark, tiny_dir, str(tmp_path))
    assert_results_equal(
        spans_df, run_reference_sql(tiny_dir, "upsert_attendance_spans")
    )
    assert len(list(tmp_path.rglob("_manifest.json"))) == 3


def test_late_counts_merge_idempotently_and_unsuppress_subject(
    spark, tmp_path, monkeypatch
):
    directory_df = source(
        spark, "school_directory", [dict(school=n) for n in (1, 2, 3)]
    )
    store = SuccessRateStore(spark, str(tmp_path), directory_df, PREVIEW_RULES)

    def create_batch(tests_by_school):
        counts = [
            dict(school=school, valid_tests=n, n_on_track=8)
            for school, n in tests_by_school.items()
        ]
        return source(spark, "school_base", counts)

    initial_df = create_batch({1: 20, 2: 40})
    late_df = create_batch({1: 12, 3: 32})
    store.merge(initial_df, "first")
    before_df = store.rates()

    def interrupt_commit(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(UpsertTable, "_commit", interrupt_commit)
        store.merge(late_df, "late")
    assert_results_equal(store.rates(), before_df)

    store.merge(late_df, "late")
    store.merge(late_df, "late")
    changes_df = diff_rates(before_df, store.rates())
    assert collect_by_key(
        changes_df, "school", "valid_tests", "pct_on_mastered", "outcome"
    ) == {
        1: (32, 50.0, "updated"),
        2: (40, 20.0, "unchanged"),
        3: (32, 25.0, "inserted"),
    }
