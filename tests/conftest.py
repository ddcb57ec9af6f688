"""Shared fixtures for Spark sessions, test data directories and job results."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from flatledger.jobs import discover_all_jobs
from flatledger.session import build_session
from flatledger.sources.tables import Store
from tests.cases import CASES
from tests.samples import FORCE_SKEW_CONF, make_edge_case_tables, write_input_tables

TEST_CONF = {
    "spark.sql.shuffle.partitions": "4",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
    # These two settings let the test sessions share Spark's codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
MAX_CONCURRENT_JOBS = 3


def get_test_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def create_session_with_conf(spark, conf):
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    dir_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", TEST_CONF | dir_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def huge(spark):
    """Return a session that forces the skew and large-table code paths, even on small inputs."""
    return create_session_with_conf(spark, FORCE_SKEW_CONF)


@pytest.fixture(params=["spark", "huge"])
def either(request):
    """Parametrize a test over the default and forced-skew sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path):
    return Store.at(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def small_data():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("empty"), towns=[], storeys=[])


@pytest.fixture
def data_dir(case, request):
    """Return the data directory for the current test case."""
    return request.getfixturevalue(CASES[case][0])


@pytest.fixture
def result(job, case, background_runs):
    """Return the job's output for the current test case as an Arrow table."""
    return background_runs[job, case].result()


@pytest.fixture(scope="session", autouse=True)
def background_runs(spark, request):
    """Run the selected tests' jobs concurrently, since one small job leaves most cores idle."""
    jobs = discover_all_jobs()

    def run_job(job, data_dir, conf):
        return jobs[job](create_session_with_conf(spark, conf), data_dir).toArrow()

    test_params = [
        test.callspec.params for test in request.session.items if takes_result(test)
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    futures = {}
    for job, case in dict.fromkeys(
        (params["job"], params["case"]) for params in test_params
    ):
        data_fixture, conf = CASES[case]
        futures[job, case] = pool.submit(
            run_job, job, request.getfixturevalue(data_fixture), conf
        )
    yield futures
    pool.shutdown(cancel_futures=True)


def takes_result(test):
    return "result" in test.fixturenames


def pytest_collection_modifyitems(items):
    """Move tests that wait on background jobs to the end of the run."""
    items.sort(key=takes_result)
