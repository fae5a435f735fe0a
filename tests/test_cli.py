"""Tests for the command-line interface."""

import json

import pytest

from crestline.catalog import BATCH_JOBS, REPORTS, STREAM_JOBS
from crestline.cli import main
from tests.tables import (
    make_hospital_line,
    make_state_line,
    read_output_lines,
    make_world_line,
    write_lines,
)


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("crestline.cli.build_session", lambda name: spark)


def test_list_describes_all_jobs_and_reports(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[1] for line in lines[::2]] == [
        *BATCH_JOBS,
        *STREAM_JOBS,
        *REPORTS,
    ]
    assert all(description.endswith(".") for description in lines[1::2])


def test_batch_job_accepts_paths_and_parameters(tmp_path):
    source = write_lines(
        tmp_path / "world.csv", [make_world_line("12/31/2021", "Alba", 4, "Far Isles")]
    )
    path_args = ["--source", source, "--output", str(tmp_path / "output")]
    main(
        [
            "run",
            "death-increase",
            *path_args,
            "--set",
            "year=2021",
            "--set",
            "country=Far Isles",
        ]
    )
    documents = read_output_lines(tmp_path / "output/result")
    assert documents == ['{"month":12,"province":"Alba","increase":4}']


def test_batch_job_prints_summary_and_reports_existing_output_error(tmp_path, capsys):
    source = write_lines(
        tmp_path / "hospitals.csv", [make_hospital_line("d", "Alba", 1, 2), "", ""]
    )
    output = str(tmp_path / "output")
    command = ["run", "icu-share", "--source", source, "--output", output]
    main(command)
    assert json.loads(capsys.readouterr().out) == {
        "output": output,
        "rows": 1,
        "rejects": 2,
    }
    with pytest.raises(SystemExit, match="1"):
        main(command)
    assert "already exists" in capsys.readouterr().err


def test_cli_arguments_override_config_file(tmp_path):
    source = write_lines(
        tmp_path / "states.csv", [make_state_line("20200301", "Alba", 4)]
    )
    settings = {
        "source": source,
        "output": str(tmp_path / "unused"),
        "seconds": 2,
        "once": True,
    }
    settings["store"] = {"format": "noop", "options": {"collection": "states"}}
    config_path = write_lines(tmp_path / "job.json", [json.dumps(settings)])
    main(
        [
            "stream",
            "state-increases",
            "--config",
            config_path,
            "--output",
            str(tmp_path / "output"),
        ]
    )
    assert read_output_lines(tmp_path / "output/result") == [
        '{"state":"Alba","monthly_increase":0}'
    ]
    assert not (tmp_path / "unused").exists()


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["--source", "in"], "output"),
        (["--source", "in", "--output", "out", "--set", "yaer=2021"], "yaer"),
        (["--config", "missing.json"], "missing.json"),
    ],
)
def test_error_message_identifies_invalid_setting(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(["run", "death-increase", *arguments])
    assert complaint in capsys.readouterr().err


def test_report_is_printed_or_written_to_output(sample_dir, tmp_path, capsys):
    command = ["report", "monthly_death_increase_signed", "--data-dir", sample_dir]
    main(command)
    assert "increase" in capsys.readouterr().out
    main([*command, "--output", str(tmp_path / "output"), "--format", "json"])
    assert len(read_output_lines(tmp_path / "output")) == 12


def test_report_accepts_only_supported_parameters(sample_dir, tmp_path, capsys):
    command = ["report", "monthly_death_increase_signed", "--data-dir", sample_dir]
    main(
        [
            *command,
            "--set",
            "year=2021",
            "--output",
            str(tmp_path / "output"),
            "--format",
            "json",
        ]
    )
    assert sorted(
        json.loads(line)["month"] for line in read_output_lines(tmp_path)
    ) == [1, 2]
    with pytest.raises(SystemExit):
        main([*command, "--set", "clusters=3"])
    assert "clusters" in capsys.readouterr().err
