"""End-to-end CLI tests, from raw input files to output tables."""

import json
from pathlib import Path

import pandas as pd
import pytest

from shortfinal.cli import build_parser, main
from shortfinal.cli.commands import COMMANDS
from shortfinal.sources.tables import read_table
from tests.builders import poll_body, make_track, values, write_folder


@pytest.fixture
def cli(spark, capsys):
    def run(command: str):
        main(command.split())
        return json.loads(capsys.readouterr().out or "null")

    return run


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([name, "--help"])
    assert name in capsys.readouterr().out


def test_pipeline_builds_analytical_table_from_raw_files(spark, cli, tmp_path):
    bodies = {
        f"poll{idx}.json": poll_body(row) for idx, row in enumerate(make_track("AAGG"))
    }
    polls_dir = write_folder(tmp_path / "polls", bodies)
    readings = {
        "w.json": {"2024-01-01T10:00": {"LIS": {"temperatura": 14.5}, "OPO": {}}}
    }
    weather_dir = write_folder(tmp_path / "weather", readings)
    out = tmp_path / "out"

    profile = cli(f"inspect-states --state-files {polls_dir} --radii-km 1 5")
    radius_counts = [
        profile[f"within_{suffix}"] for suffix in ("1_km_LIS", "5_km_LIS", "5_km_FAO")
    ]
    assert (profile["snapshots"], radius_counts) == (4, [0, 2, 0])
    assert cli(f"convert-states --state-files {polls_dir} --output {out}")["rows"] == 4
    assert (
        cli(f"convert-weather --weather-files {weather_dir} --output {out}")["rows"]
        == 2
    )

    detect_command = f"build-approaches --states {out}/states --output {out}"
    assert cli(f"{detect_command} --landing-km 0.5") == {
        "landing_events": 0,
        "approaches": 0,
    }
    assert len(read_table(spark, f"{out}/approaches").columns) == 17
    assert cli(detect_command) == {"landing_events": 1, "approaches": 1}

    input_args = f"--approaches {out}/approaches --weather {out}/weather"
    report = cli(
        f"build-analytical {input_args} --output {out} --publish-to {tmp_path}/plain"
    )
    published = report["published"]["approaches_weather"]
    assert published == {"path": f"{tmp_path}/plain/approaches_weather", "rows": 1}
    assert pd.read_parquet(published["path"]).shape == (1, 27)
    assert (report["coverage_percent"], report["weather_rows_by_airport"]["LIS"]) == (
        100,
        1,
    )
    analytical = read_table(spark, f"{out}/approaches_weather")
    assert values(analytical, "duration_seconds", "temperatura") == [(120, 14.5)]
    assert len(cli(f"compact --output {out}")["superseded"]) == 1


def test_build_approaches_accepts_states_without_row_seq(spark, cli, tmp_path):
    pdf = pd.DataFrame(make_track("AAG", baro_altitude=90.0, velocity=70.0))
    pdf.assign(vertical_rate=[-4.0, None, None]).to_parquet(tmp_path / "states.parquet")
    cli(f"build-approaches --states {tmp_path}/states.parquet --output {tmp_path}/out")
    approaches = read_table(spark, f"{tmp_path}/out/approaches")
    assert values(approaches, "points", "mean_vertical_rate") == [(3, -4.0)]


def test_every_query_is_documented(cli):
    docs = (Path(__file__).parents[1] / "QUERIES.md").read_text()
    for name, description in cli("list-queries").items():
        assert f"**{name}**: {description}" in docs


def test_query_result_can_be_saved(cli, rough_dir, tmp_path):
    report = cli(f"query feed_silences --data {rough_dir} --save-to {tmp_path}/out")
    assert len(pd.read_parquet(report["folders"][0])) == report["rows"] > 0
