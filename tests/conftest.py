from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from quoteloom.plans.catalog import all_jobs
from quoteloom.spark_session import get_session
from tests.markets import write_edge_case_market, write_tables, write_tiny_market

SCALE_FACTORS = {"small": "sf0.001", "medium": "sf0.01", "large": "sf0.1"}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a local session with a time zone far from UTC, to catch results that depend on it."""
    session = get_session(
        "quoteloom tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


class DataDirs(dict):
    """Input directories by dataset name. Scale-factor datasets are resolved lazily."""

    def __missing__(self, size: str) -> str:
        if "TEST_DATA_DIR" not in os.environ:
            raise RuntimeError(
                f"Set TEST_DATA_DIR to the folder that holds {SCALE_FACTORS[size]}."
            )
        return f"{os.environ['TEST_DATA_DIR']}/{SCALE_FACTORS[size]}"


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Return paths to realistic data at three scales and to edge-case, tiny and empty datasets."""
    return DataDirs(
        awkward=write_edge_case_market(tmp_path_factory.mktemp("awkward")),
        tiny=write_tiny_market(tmp_path_factory.mktemp("tiny")),
        empty=write_tables(tmp_path_factory.mktemp("empty")),
    )


@pytest.fixture(scope="session")
def job_runs(request, spark, data_dirs) -> dict[tuple[str, str], Future]:
    """Run each ``(job, data)`` pair used by the selected tests and return the completed futures.

    Query planning dominates the runtime on small datasets, so the jobs run concurrently.
    """
    jobs = all_jobs()
    params = (
        test.callspec.params
        for test in request.session.items
        if hasattr(test, "callspec")
    )
    run_keys = dict.fromkeys(
        (p["job"], p["data"]) for p in params if {"job", "data"} <= p.keys()
    )

    def run_job(job: str, data: str) -> pa.Table:
        return jobs[job](spark, data_dirs[data]).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {key: pool.submit(run_job, *key) for key in run_keys}


@pytest.fixture
def result(job_runs, job: str, data: str) -> pa.Table:
    return job_runs[job, data].result()


@pytest.fixture
def data_dir(data_dirs, data: str) -> str:
    return data_dirs[data]
