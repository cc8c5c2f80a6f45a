from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from quoteloom import cli
from quoteloom.plans.catalog import all_jobs
from quoteloom.runtime import (
    run_concurrently,
    materialize,
    scratch_folder,
    short_lived_scratch,
)


def test_intermediate_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with short_lived_scratch(spark):
        (df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
        files = [Path(urlparse(uri).path) for uri in df.inputFiles()]
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert all(
            file.is_file() and file.is_relative_to(urlparse(checkpoint_dir).path)
            for file in files
        )
    assert files and not any(file.exists() for file in files)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "step")


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("job", all_jobs())
def test_empty_inputs_produce_empty_results(job, result):
    assert result.num_rows == (55 if job == "market_holidays" else 0)
