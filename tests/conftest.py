"""Shared fixtures for Spark sessions, datasets and job results."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from mastwatch.operators.joins import BROADCAST_LIMIT_KEY
from mastwatch.plans.catalogue import JOBS
from mastwatch.streaming.runner import LOCAL_DISK_SETTINGS
from tests import awkward
from tests.builders import write_tables
from tests.checks import rows


def pytest_collection_modifyitems(items):
    """Run tests that wait for a job result last, so the others overlap with the background jobs."""
    items.sort(key=lambda test: "result" in test.fixturenames)


@pytest.fixture(scope="session")
def spark():
    """Provide a session in a non-UTC time zone with DST, since results must not depend on the zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=LOCAL_DISK_SETTINGS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark):
    """Provide a session that forces large-data plans: uncoalesced partitions and salted joins."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_KEY, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    return session


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    return {
        "sample": f"{os.environ['TEST_DATA_DIR']}/sf0.01",
        "large": f"{os.environ['TEST_DATA_DIR']}/sf0.1",
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **awkward.generate_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="session", autouse=True)
def job_runs(request, spark, strained, data_dirs):
    """Run each (job, dataset) pair required by the selected tests once, in a thread pool."""

    def run_job(job: str, data_set: str) -> list[dict]:
        return rows(
            JOBS[job](strained if data_set == "awkward" else spark, data_dirs[data_set])
        )

    tests = request.session.items
    test_params = [
        test.callspec.params for test in tests if "result" in test.fixturenames
    ]
    run_keys = dict.fromkeys(
        (params["job"], params["data_set"]) for params in test_params
    )
    pool = ThreadPoolExecutor(6)
    yield {
        key: pool.submit(inheritable_thread_target(spark)(run_job), *key)
        for key in run_keys
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def data_dir(data_dirs, data_set):
    return data_dirs[data_set]


@pytest.fixture
def result(job_runs, job, data_set):
    return job_runs[job, data_set].result()
