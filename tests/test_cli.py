"""Tests for the command-line interface."""

import json
import shutil

import pytest

from chalkline import cli
from chalkline.catalog import JOBS
from chalkline.sources.tables import Sources
from tests.support import (
    assert_results_equal,
    connect_duckdb,
    rows,
    run_reference_sql,
    write_source,
)


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_lists_every_job_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_runs_job_with_rules_file(run, spark, tiny_dir, tmp_path):
    rules_path = tmp_path / "rules.json"
    lenient_rules = {"base": "preview", "elpa_growth_scale": {"cuts": [0, -1, -2, -3]}}
    rules_path.write_text(json.dumps(lenient_rules))
    run(
        "run",
        "preview_elpa_grades",
        "--source",
        tiny_dir,
        "--output",
        tmp_path,
        "--rules",
        rules_path,
    )
    output_df = spark.read.csv(f"{tmp_path}/preview_elpa_grades/version=1", header=True)
    assert set(rows(output_df.dropna(), "grade_elpa")) == {("A",)}


@pytest.mark.parametrize(
    "job, message",
    [("preview_heat_map", "other generation"), ("title_1_status", "takes no --rules")],
)
def test_rejects_rules_incompatible_with_job(job, message, tmp_path, capsys):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text('{"base": "modeling"}')
    with pytest.raises(SystemExit):
        cli.main(
            ["run", job, "--source", "x", "--output", "y", "--rules", str(rules_path)]
        )
    assert message in capsys.readouterr().err


def test_follow_processes_available_feed_data(run, tiny_dir, tmp_path):
    write_source(tmp_path / "feed" / "a.parquet", "attendance_spans", [{}])
    path_args = (
        "--feed",
        tmp_path / "feed",
        "--source",
        tiny_dir,
        "--state",
        tmp_path / "state",
    )
    assert "2016-02-29" in run("follow", "submission_timeliness", *path_args)


def test_ingested_deliveries_are_readable_as_sources(run, spark, tiny_dir, tmp_path):
    source_dir = tmp_path / "sources"
    source_dir.mkdir()
    shutil.copy(f"{tiny_dir}/school_calendars.parquet", source_dir)
    deliveries = [
        ("load-attendance", "attendance_spans", ","),
        ("load-demographics", "student_demographics", "\t"),
    ]
    for command, table, separator in deliveries:
        (tmp_path / table).mkdir()
        file_path = f"{tmp_path}/{table}/all.txt"
        connect_duckdb(tiny_dir).sql(f"FROM {table}").write_csv(
            file_path, sep=separator
        )
        run(command, "--delivery", tmp_path / table, "--source", source_dir)

    job = "school_chronic_absence_rates"
    run("run", job, "--source", source_dir, "--output", tmp_path / "out")
    result = spark.read.parquet(f"{tmp_path}/out/results/{job}/version=1")
    assert_results_equal(result, run_reference_sql(tiny_dir, job))

    sources = Sources(spark, str(source_dir))
    previous_fingerprint = sources.fingerprint([table])
    run(command, "--delivery", tmp_path / table, "--source", source_dir)
    assert sources.fingerprint([table]) != previous_fingerprint
