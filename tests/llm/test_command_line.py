"""Tests for running corpus operators from the command line."""

from __future__ import annotations

import pytest

from tallyloom.llm.__main__ import COMMANDS, main
from tallyloom.llm.queries import quality_verdicts
from tests.support import collect_multiset


def test_writes_result_and_refuses_to_overwrite(spark, sample_tables, tmp_path):
    arguments = ["quality_verdicts", sample_tables, str(tmp_path / "out")]
    main(arguments)
    expected = collect_multiset(quality_verdicts(spark, sample_tables))
    assert collect_multiset(spark.read.parquet(arguments[-1])) == expected
    with pytest.raises(FileExistsError):
        main(arguments)


def test_help_lists_all_commands(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(query.__name__ in help_text for query in COMMANDS)
