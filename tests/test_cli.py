"""Tests for the command-line interface."""

import inspect

import pytest

from riskloom import cli
from tests.support import read_export, stored


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_query_writes_output_under_query_name(spark, tiny_dir, tmp_path):
    cli.main(
        [
            "query",
            "installment_dpd",
            tiny_dir,
            str(tmp_path),
            "--as-of",
            "2040-01-01",
            "--csv",
        ]
    )
    assert {row["bucket"] for row in read_export(tmp_path / "installment_dpd")} == {
        "Bucket 4 (>90)"
    }
    cli.main(["query", "vintage_triangle", tiny_dir, str(tmp_path)])
    long_rates = (
        stored(tmp_path / "vintage_triangle")
        .query("age == 3")
        .set_index("vintage")
        .pct_30
    )
    wide_rates = {
        row["vintage"]: float(row["age_3"])
        for row in read_export(tmp_path / "wide_triangle")
        if row["age_3"]
    }
    assert wide_rates == long_rates.dropna().to_dict()
    with pytest.raises(ValueError, match="does not take as_of"):
        cli.main(
            ["query", "woe_bins", tiny_dir, str(tmp_path), "--as-of", "2024-01-01"]
        )


@pytest.mark.parametrize(
    "line",
    [
        "crm-marts offers.csv sellers.csv out --calls 2024.csv 2025.csv --as-of 2025-01-31",
        "prepare in.csv out",
        "train-logistic in.csv models",
        "train-boosted in.csv models --weighting balanced --trials 3 --seed 1",
        "segment in.csv models --clusters 5 --seed 1",
        "score in.json models out --kind boosted --reasons 3",
        'portfolio in.csv models out --settings {"trees":200}',
        "score-portfolio in.csv models out",
        "train-scorecard in.csv models",
        "score-by-card in.csv models out",
        'compare-models in.csv out --seed 1 --settings {"max_depth":3}',
        "name-segments in.csv models --seed 1",
        "score-collections balances payments scores models --first-held-out 202501",
        "clean-meters in.txt out --id-pattern house_([0-9]+)",
        "train-forecaster hourly models --window 48 --horizon 6 --cleaned",
        "train-multivariate in.txt models --measures voltage --window 48",
        "forecast in.txt models out --hours 48",
        "train-pictures scans models --image-size 224",
        "classify uploads models out --threshold 0.4",
    ],
)
def test_command_options_match_job_signature(line):
    options = vars(cli.build_parser().parse_args(line.split()))
    del options["command"]
    inspect.signature(options.pop("job")).bind("a session", **options)
