"""Test the command-line interface."""

from __future__ import annotations

import pytest

from tallyloom import cli
from tests.support import read_sorted_lines, write_table


def test_every_job_and_query_has_help(capsys):
    commands = [
        [],
        ["query"],
        *([job] for job in cli.JOBS),
        *(["query", q] for q in cli.QUERIES),
    ]
    parser = cli.build_parser()
    for command in commands:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([*command, "--help"])
        assert exc_info.value.code == 0
    assert "Count the lines of a text URL log" in capsys.readouterr().out


def test_job_accepts_path_numeric_and_rule_arguments(spark, tmp_path):
    input_path = write_table(
        tmp_path / "pairs", "left_pairs", [(1, "a", 9), (2, "a", 3)]
    )
    options = [
        "--seed",
        "5",
        "--slices",
        "2",
        "--within",
        "largest",
        "--across",
        "subtract",
    ]
    cli.main(["save-key-totals", input_path, f"{tmp_path}/out", *options])
    assert read_sorted_lines(tmp_path / "out") == ["(a,4)"]


def test_job_accepts_flags_and_prints_result(spark, tmp_path, capsys):
    (tmp_path / "log").write_text("art/ann\n")
    cli.main(["count-visits", f"{tmp_path}/log", "--strict"])
    assert "ann" in capsys.readouterr().out


def test_query_result_is_saved_as_parquet(spark, awkward_tables, tmp_path):
    cli.main(
        [
            "query",
            "count_rows",
            awkward_tables,
            "--save",
            f"{tmp_path}/out",
            "--show",
            "0",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out").collect() == [(31,)]


def test_rejects_unknown_rule(capsys):
    with pytest.raises(SystemExit):
        cli.main(["save-key-totals", "in", "out", "--within", "divide"])
    assert "choose from add" in capsys.readouterr().err
