"""End-to-end CLI tests for the corpus jobs."""

import json

import numpy as np
import pyarrow.parquet as pq
import pytest

from shortfinal.llm.jobs import JOBS, build_parser, main


@pytest.fixture
def run(spark, capsys, tmp_path):
    """Provide a runner that writes to a directory named after the job and returns the output rows."""

    def run_job(name: str, input_path, options: str = "") -> list[dict]:
        main(
            f"{name} --input {input_path} --output {tmp_path / name} {options}".split()
        )
        rows = pq.read_table(tmp_path / name).to_pylist()
        assert json.loads(capsys.readouterr().out)["written"] == len(rows)
        return rows

    return run_job


@pytest.mark.parametrize("name", JOBS)
def test_every_job_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([name, "--help"])
    assert "--output" in capsys.readouterr().out
