from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from reticent import cli
from reticent.registry import QUERIES
from tests.support import at


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_every_query():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in QUERIES)


def test_passes_options_to_query_and_writes_output(small_dir, tmp_path, capsys):
    cli.main(["top_salaries", "--data", small_dir, "--out", str(tmp_path), "--n", "5"])
    assert pq.read_table(capsys.readouterr().out.strip()).num_rows == 5


def test_naive_timestamp_is_parsed_as_utc():
    args = cli.build_parser().parse_args(
        ["privilege_diff", "--data", ".", "--since", "2025-01-01"]
    )
    assert args.since == at(0)


def test_keyed_job_requires_secret_file(small_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["noisy_aggregate", "--data", small_dir])
    assert "--secret-file" in capsys.readouterr().err
