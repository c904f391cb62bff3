"""Test the command-line interface for the corpus jobs."""

import runpy

import pytest


@pytest.mark.usefixtures("spark")
def test_cli_prints_job_result(data_root, monkeypatch, capsys):
    monkeypatch.setattr(
        "sys.argv", ["llm", "quality_rule_ablations", str(data_root / "sf0.001")]
    )
    runpy.run_module("tillhouse.llm", run_name="__main__")
    assert "regained_docs" in capsys.readouterr().out
