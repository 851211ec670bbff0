"""End-to-end pipeline tests covering outputs, source validation and resuming runs."""

import csv
import shutil
from dataclasses import replace
from datetime import date

import pytest

from chalkline.operators.joins import DuplicateKeyError
from chalkline.plans.modeling import outputs as modeling_outputs
from chalkline.plans.modeling.jobs import (
    grades_from_delivered_growth,
    modeling_full_run,
)
from chalkline.plans.modeling.plan import ModelingRun
from chalkline.plans.preview import grades
from chalkline.plans.preview import outputs as preview_outputs
from chalkline.plans.preview.jobs import (
    preview_final_grades,
    preview_full_run,
    preview_growth_grades,
    preview_participation_schools,
)
from chalkline.plans.preview.plan import PreviewRun
from chalkline.plans.run import Run, step
from chalkline.reports.outcomes import get_district_files_table, publish_district_files
from chalkline.reports.sensitivity import modeling_legacy_final_grades
from chalkline.reports.snapshots import COMPARED_COLUMNS, accountability_snapshot_diff
from chalkline.rules import MODELING_RULES, PREVIEW_RULES, GradeScale
from chalkline.sources.schemas import SCHEMAS, SchemaMismatchError
from chalkline.sources.tables import Sources
from chalkline.statements import build_statement
from chalkline.storage.outputs import OutputFolder
from chalkline.vocabulary import SCHOOL_KEY
from tests.support import (
    assert_results_equal,
    list_csv_files,
    connect_duckdb,
    sort_rows,
    collect_by_key,
    rows,
    run_reference_sql,
)


def copy_sources(source_dir, target_dir, **queries):
    """Copy the source tables, replacing those named in `queries` with the query results."""
    target_dir.mkdir()
    for name in SCHEMAS:
        query = queries.get(name, f"FROM {name}")
        connect_duckdb(source_dir).sql(query).write_parquet(
            f"{target_dir}/{name}.parquet"
        )
    return str(target_dir)


def read_csv_rows(table):
    for path in list_csv_files(table):
        with path.open(encoding="utf-8", newline="") as file:
            yield from csv.DictReader(file)


def assert_outputs_match_reference(summary, folder, outputs, source_dir):
    counts = collect_by_key(summary, "output_name", "n_rows", "n_schools")
    assert list(counts) == sorted(output.name for output in outputs)
    for output in outputs:
        expected = run_reference_sql(source_dir, output.name)
        assert_results_equal(
            folder.table(output).read().select(expected.column_names), expected
        )
        assert counts[output.name] == (
            len(expected),
            len(set(rows(expected, *SCHOOL_KEY))),
        )


def test_failed_preview_run_resumes_from_completed_outputs(
    spark, small_dir, tmp_path, monkeypatch
):
    folder = OutputFolder(spark, str(tmp_path))
    heat_map = grades.heat_map
    with monkeypatch.context() as patch:
        failing_filter = "IF(subgroup = 'Subgroups', raise_error('stop'), true)"
        patch.setattr(
            grades,
            "heat_map",
            lambda averages: heat_map(averages).filter(failing_filter),
        )
        with pytest.raises(Exception, match="stop"):
            preview_full_run(spark, small_dir, folder.path)
    locations_by_output = {
        output: folder.table(output).locations() for output in preview_outputs.ALL
    }
    unfinished = [
        output for output, locations in locations_by_output.items() if not locations
    ]
    assert unfinished == [preview_outputs.HEAT_MAP, preview_outputs.FINAL_GRADES]
    partial_version_dir = tmp_path / "preview_heat_map" / "version=1"
    partial_version_dir.mkdir(parents=True, exist_ok=True)
    (partial_version_dir / "part-00000.csv").write_text("system,school\n1,")

    summary = preview_full_run(spark, small_dir, folder.path)
    assert_outputs_match_reference(summary, folder, preview_outputs.ALL, small_dir)
    for output in locations_by_output.keys() - unfinished:
        assert folder.table(output).locations() == locations_by_output[output]

    csv_rows = read_csv_rows(folder.table(preview_outputs.ACHIEVEMENT_GRADES))
    keys = [
        (int(row["system"]), int(row["school"]), row["subgroup"]) for row in csv_rows
    ]
    assert keys == sorted(keys)


def test_modeling_run_writes_dated_outputs_and_is_idempotent(
    spark, small_dir, tmp_path
):
    run_date = date(2017, 9, 6)
    folder = OutputFolder(spark, str(tmp_path), run_date, date_all=True)
    summary = modeling_full_run(spark, small_dir, folder.path, run_date=run_date)
    assert_outputs_match_reference(
        summary, folder, modeling_outputs.ALL_OUTPUTS, small_dir
    )
    assert all(path.name.endswith("_2017-09-06") for path in tmp_path.iterdir())
    final_grades = read_csv_rows(folder.table(modeling_outputs.FINAL_GRADES))
    assert all(row["system_name"] and row["school_name"] for row in final_grades)

    files = set(tmp_path.rglob("*"))
    assert_results_equal(
        modeling_full_run(spark, small_dir, folder.path, run_date=run_date), summary
    )
    assert set(tmp_path.rglob("*")) == files


class ElpaOnlyRun(PreviewRun):
    OUTPUTS = (preview_outputs.ELPA_GRADES,)


def test_outputs_are_recomputed_when_rules_or_sources_change(spark, tiny_dir, tmp_path):
    source_dir = copy_sources(tiny_dir, tmp_path / "sources")
    folder = OutputFolder(spark, str(tmp_path / "out"))

    def run_and_collect_grades(rules):
        summary = ElpaOnlyRun(Sources(spark, source_dir), rules).complete(folder)
        assert summary.count() == 1
        return set(
            rows(
                folder.table(preview_outputs.ELPA_GRADES).read().dropna(), "grade_elpa"
            )
        )

    lenient_rules = replace(
        PREVIEW_RULES, elpa_growth_scale=GradeScale((0, -1, -2, -3))
    )
    assert len(run_and_collect_grades(PREVIEW_RULES)) > 1
    assert run_and_collect_grades(lenient_rules) == {("A",)}
    empty_rates = connect_duckdb(tiny_dir).sql("FROM reported_rates WHERE false")
    empty_rates.write_parquet(f"{source_dir}/reported_rates.parquet")
    assert run_and_collect_grades(lenient_rules) == set()


@pytest.mark.parametrize(
    "table, query, error",
    [
        (
            "value_added",
            "SELECT * EXCLUDE (trend) FROM value_added",
            SchemaMismatchError,
        ),
        (
            "school_base",
            "SELECT * REPLACE (year::TEXT AS year) FROM school_base",
            SchemaMismatchError,
        ),
        (
            "school_directory",
            "FROM school_directory UNION ALL FROM school_directory",
            DuplicateKeyError,
        ),
    ],
)
@pytest.mark.parametrize("full_run", [preview_full_run, modeling_full_run])
def test_invalid_sources_fail_run_before_writing(
    spark, tiny_dir, tmp_path, full_run, table, query, error
):
    source_dir = copy_sources(tiny_dir, tmp_path / "sources", **{table: query})
    with pytest.raises(error, match=table):
        full_run(spark, source_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("job", [preview_participation_schools, preview_final_grades])
def test_missing_column_fails_job_before_publishing(spark, tiny_dir, tmp_path, job):
    rename_sql = "SELECT * RENAME (tested AS n_tested) FROM school_base"
    source_dir = copy_sources(tiny_dir, tmp_path / "sources", school_base=rename_sql)
    with pytest.raises(SchemaMismatchError, match="tested is missing"):
        job(spark, source_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_grades_from_growth_file_match_reference_without_student_bands(
    spark, small_dir, tmp_path
):
    source_dir = tmp_path / "sources"
    growth_path = str(tmp_path / "growth.csv")
    source_dir.mkdir()
    for name in set(ModelingRun.SOURCES) - {"student_bands"}:
        shutil.copy(f"{small_dir}/{name}.parquet", source_dir)
    connect_duckdb(small_dir).sql(
        build_statement("subgroup_growth_quintiles")
    ).write_csv(growth_path)
    result = grades_from_delivered_growth(spark, str(source_dir), growth_path).drop(
        "n_growth_letters"
    )
    assert_results_equal(
        result,
        run_reference_sql(small_dir, "modeling_final_grades").select(result.columns),
    )


def test_growth_file_is_read_by_column_name_and_validated(spark, tiny_dir, tmp_path):
    def load_growth_grades(filename, *lines):
        (tmp_path / filename).write_text("\n".join(lines))
        sources = Sources(
            spark, tiny_dir, files={"subgroup_growth": str(tmp_path / filename)}
        )
        return collect_by_key(
            ModelingRun(sources, MODELING_RULES).subgroup_growth_quintiles,
            "school",
            "grade_growth",
        )

    header = "grade_growth,subgroup,school,system"
    lines = [
        f"{grade},Asian,{school},1"
        for school, grade in enumerate(["F", "a", "A ", "E", ""])
    ]
    assert load_growth_grades("good.csv", header, *lines) == {
        0: "F",
        1: None,
        2: None,
        3: None,
        4: None,
    }
    with pytest.raises(DuplicateKeyError):
        load_growth_grades("repeated.csv", header, lines[0], lines[0])
    with pytest.raises(SchemaMismatchError):
        load_growth_grades("short.csv", "grade_growth,school,system", "A,1,1")


def test_job_reads_csv_sources_and_writes_side_output(spark, tiny_dir, tmp_path):
    shutil.copy(f"{tiny_dir}/school_directory.parquet", tmp_path)
    raw_headers_sql = """SELECT 'x' AS "Note", * RENAME (school_number AS "School Number")
        FROM value_added"""
    connect_duckdb(tiny_dir).sql(raw_headers_sql).write_csv(
        f"{tmp_path}/value_added.csv"
    )
    folder = OutputFolder(spark, str(tmp_path / "out"))
    result = preview_growth_grades(spark, str(tmp_path), folder.path)
    assert_results_equal(result, run_reference_sql(tiny_dir, "preview_growth_grades"))
    composites = folder.table(preview_outputs.HS_GROWTH_COMPOSITES).read()
    assert_results_equal(
        composites, run_reference_sql(tiny_dir, "preview_hs_growth_composites")
    )


def test_failing_step_runs_once_for_concurrent_callers(spark, tiny_dir):
    attempts = []

    class FailingRun(Run):
        @step
        def broken(self):
            attempts.append(1)
            raise InterruptedError

    with pytest.raises(InterruptedError):
        FailingRun(Sources(spark, tiny_dir), PREVIEW_RULES).prepare(
            "broken", "broken", "broken"
        )
    assert attempts == [1]


def test_run_variant_reuses_only_steps_unaffected_by_rule_changes(spark, tiny_dir):
    base_run = ModelingRun(Sources(spark, tiny_dir), MODELING_RULES)
    reweighted_run = base_run.under(replace(MODELING_RULES, all_students_pct=50))
    assert reweighted_run.absenteeism_indicator is base_run.absenteeism_indicator
    stricter_run = base_run.under(replace(MODELING_RULES, min_n=100))
    assert rows(stricter_run.absenteeism_indicator) != rows(
        base_run.absenteeism_indicator
    )


def test_legacy_run_publishes_mislabeled_elpa_indicator(spark, tiny_dir, tmp_path):
    modeling_legacy_final_grades(spark, tiny_dir, str(tmp_path))
    legacy = (
        OutputFolder(spark, f"{tmp_path}/legacy")
        .table(modeling_outputs.ELPA_INDICATOR)
        .read()
    )
    legacy_counts, current_counts = (
        table.to_pandas().groupby("subgroup").valid_tests.sum()
        for table in (
            legacy.toArrow(),
            run_reference_sql(tiny_dir, "modeling_elpa_indicator"),
        )
    )
    assert "Hispanic" not in legacy_counts
    assert (
        legacy_counts["Black"] == current_counts["Black"] + current_counts["Hispanic"]
    )


def test_publishes_one_sorted_file_per_district_partition(spark, small_dir, tmp_path):
    published = rows(
        publish_district_files(spark, small_dir, str(tmp_path)), *SCHOOL_KEY
    )
    files = list_csv_files(get_district_files_table(spark, str(tmp_path)))
    assert len(files) == len({system for system, _ in published})
    for path in files:
        district = int(path.parent.name.removeprefix("district="))
        csv_rows = csv.DictReader(path.read_text(encoding="utf-8").splitlines())
        schools = [(int(row["system"]), int(row["school"])) for row in csv_rows]
        assert schools == sorted(
            school for school in published if school[0] == district
        )


def test_snapshot_diff_reports_changes_from_late_arriving_counts(
    spark, messy_dir, tmp_path
):
    def load_and_verify_snapshot(as_of_date):
        connection = connect_duckdb(messy_dir)
        connection.sql(
            f"""CREATE OR REPLACE VIEW school_base AS FROM '{messy_dir}/school_base.parquet'
            WHERE epoch(received_at) < epoch(DATE '{as_of_date}')"""
        )
        reference = connection.sql(
            build_statement("modeling_accountability_file")
        ).to_arrow_table()
        snapshot_table = OutputFolder(spark, str(tmp_path), as_of_date).table(
            modeling_outputs.ACCOUNTABILITY_FILE
        )
        assert_results_equal(snapshot_table.read(), reference)
        return {
            row[:5]: row[5:]
            for row in rows(reference, *reference.column_names[:5], *COMPARED_COLUMNS)
        }

    changes = accountability_snapshot_diff(spark, messy_dir, str(tmp_path))
    old = load_and_verify_snapshot(date(2015, 9, 6))
    new = load_and_verify_snapshot(date(2015, 9, 29))
    expected = [
        (
            *key,
            "changed" if key in old else "added",
            *sum(zip(old.get(key, [None] * 4), new_values), ()),
        )
        for key, new_values in new.items()
        if old.get(key) != new_values
    ]
    assert {row[5] for row in expected} == {"added", "changed"}
    assert rows(changes) == sort_rows(expected)
