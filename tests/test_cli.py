import json
from datetime import date

import pytest

from martwright.catalogue import JOBS
from martwright.cli import build_parser, main


def test_every_job_has_help_text(capsys):
    parser = build_parser()
    for job in JOBS:
        assert job.__name__ in parser.format_help()
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job.__name__, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_options_are_parsed_as_job_parameter_types():
    command = (
        "weekly_demand_forecast --source in --target out --cutoff 2026-02-02 --weeks 6"
    )
    args = build_parser().parse_args(command.split())
    assert (args.cutoff, args.weeks) == (date(2026, 2, 2), 6)


def test_load_build_and_report_end_to_end(spark, awkward, lake, capsys):
    assert main(["load_shop", "--source", awkward, "--target", lake.location]) == 0
    assert (
        main(["build_marts", "--source", lake.location, "--target", lake.location]) == 3
    )
    assert "orders count: expected=1500.00" in capsys.readouterr().err
    assert (
        main(
            ["cohort_retention", "--source", lake.location, "--save-to", lake.location]
        )
        == 0
    )
    assert not lake.read("report.cohort_retention").isEmpty()
