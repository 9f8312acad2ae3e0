"""Tests for the command-line interface."""

import re
from datetime import datetime

import pytest

from adloom import cli
from adloom.plans import JOBS, kpis_sql
from tests.compare import assert_matches_sql


def parse(line):
    return cli.build_parser().parse_args(line.split())


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_options_are_parsed_as_job_parameter_types():
    assert parse("attribution_time_decay in --half-life-days 0.5").half_life_days == 0.5
    assert parse(
        "attribution_lookback_sensitivity in --lookback-days 2 9"
    ).lookback_days == [2, 9]
    assert (
        parse("load_to_share_restart in --no-rehearse-restart").rehearse_restart
        is False
    )
    assert parse("generate_exposures in --viewers 12 --conf a=b=c").conf == [
        ("a", "b=c")
    ]
    timestamp = parse("kpis_as_of_time in --moment 2024-09-01T02:00+02:00").moment
    assert timestamp == datetime(2024, 9, 1)


@pytest.mark.parametrize(
    "line", ["", "no_such_job in", "campaign_kpis in --conf nonsense"]
)
def test_rejects_invalid_arguments(line):
    with pytest.raises(SystemExit):
        parse(line)


def test_job_writes_table_and_output_files(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    output = str(tmp_path / "result")
    cli.main(
        [
            "campaign_kpis",
            odd_dir,
            "--schema-name",
            "from_the_shell",
            "--output",
            output,
        ]
    )
    for saved_df in (
        spark.read.parquet(output),
        spark.table("from_the_shell.campaign_kpis"),
    ):
        assert_matches_sql(saved_df, odd_dir, kpis_sql.CAMPAIGN_KPIS)


def test_jobs_read_input_from_generated_schema(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    size_args = "--campaigns 1 --ads 2 --viewers 3 --exposures 4321 --conversions 50"
    cli.main(
        f"generate_ad_dataset schema:made_up --schema-name made_up {size_args}".split()
    )
    for job in ("campaign_kpis", "campaign_return_on_budget"):
        capsys.readouterr()
        cli.main([job, "schema:made_up"])
        assert re.search(r"CAMP001\|.* 4321\|", capsys.readouterr().out)
