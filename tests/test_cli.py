"""Test the command-line interface."""

from functools import partial, wraps
from unittest.mock import Mock

import pytest

from safralake import cli
from safralake.catalog import all_jobs
from safralake.cli import main
from safralake.operators.scoring import ScoreComponent
from safralake.plans.insights.slices import Slice


def test_list_shows_all_jobs_with_descriptions(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _description in lines] == list(all_jobs())


def test_describe_shows_job_options(capsys):
    main(["describe", "wettest_days"])
    assert "k = 20" in capsys.readouterr().out


def test_run_applies_options_and_saves_without_overwriting(spark, tiny, tmp_path):
    command = [
        "run",
        "wettest_days",
        tiny,
        "--option",
        "k=3",
        "--save",
        f"{tmp_path}/days",
    ]
    main(command)
    assert spark.read.parquet(f"{tmp_path}/days").count() == 3
    with pytest.raises(SystemExit):
        main(command)


def test_run_rejects_unsupported_option(tiny, capsys):
    with pytest.raises(SystemExit):
        main(["run", "wettest_days", tiny, "--output", "anywhere"])
    assert "takes no output" in capsys.readouterr().err


def test_json_options_are_deserialized_to_declared_types(spark, tiny, monkeypatch):
    def capture_job_kwargs(job_name: str, *options: str) -> dict:
        mock_job = Mock()
        monkeypatch.setattr(
            cli,
            "all_jobs",
            lambda: {job_name: wraps(all_jobs()[job_name])(partial(mock_job))},
        )
        main(["run", job_name, tiny, *(f"--option={option}" for option in options)])
        return mock_job.call_args.kwargs

    pillars_option = 'pillars=[{"column": "emissao_t", "inverted": true}]'
    assert capture_job_kwargs(
        "opportunity_index", 'within={"uf": "PR"}', pillars_option
    ) == {
        "within": Slice(uf="PR"),
        "pillars": [ScoreComponent("emissao_t", inverted=True)],
    }
    job_kwargs = capture_job_kwargs(
        "sliced_kpis", 'scenarios={"late": {"ano": [2023, 2024]}}'
    )
    assert job_kwargs == {"scenarios": {"late": Slice(ano=[2023, 2024])}}
    with pytest.raises(SystemExit):
        capture_job_kwargs("territory_rollup", 'within={"state": "PR"}')
