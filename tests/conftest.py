from concurrent.futures import ThreadPoolExecutor, wait
from functools import cache

import pytest

from starloom.session import build_session, checkpoint
from starloom.sources.warehouse import Warehouse
from tests.helpers import get_dataset_path, open_duckdb
from tests.odd_tables import write_edge_case_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001,made-up",
        help="the table sets to run whole jobs on: folders of TEST_DATA_DIR, 'empty' or "
        "'made-up', which may end in a seed as in 'made-up3'",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("--tables", "sf0.001,made-up").split(",")
        metafunc.parametrize("data_dir", datasets, indirect=True, scope="session")


@pytest.hookimpl(trylast=True)
def pytest_collection_modifyitems(items):
    """Run tests that wait on the background jobs last, so other tests can run in the meantime."""
    items.sort(
        key=lambda item: ("alone" in item.fixturenames, "result" in item.fixturenames)
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folder_of(tmp_path_factory):
    """Return a function that resolves a dataset's directory, generating synthetic data on demand."""

    @cache
    def resolve_dataset(name):
        if name != "empty" and not name.startswith("made-up"):
            return get_dataset_path(name)
        dataset_dir = tmp_path_factory.mktemp("tables")
        if name == "empty":
            write_edge_case_tables(dataset_dir, size=0)
        else:
            write_edge_case_tables(
                dataset_dir, seed=int(name.removeprefix("made-up") or 0)
            )
        return str(dataset_dir)

    return resolve_dataset


@pytest.fixture(scope="session")
def data_dir(request, folder_of):
    return folder_of(request.param)


@pytest.fixture(scope="session", autouse=True)
def pending_results(request, folder_of):
    """Start the selected tests' end-to-end jobs in the background and yield their futures.

    A single job leaves most cores idle, so the jobs run concurrently with the other tests. They use
    a separate Spark session to isolate them from config changes made by tests.
    """
    items = (item for item in request.session.items if "result" in item.fixturenames)
    cases = [
        (item.callspec.params["job"], item.callspec.params["data_dir"])
        for item in items
    ]
    session = request.getfixturevalue("spark").newSession() if cases else None
    runs = dict.fromkeys((job, folder_of(name)) for job, name in cases)
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        run: pool.submit(lambda job, path: checkpoint(job(session, path)), *run)
        for run in runs
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(pending_results, job, data_dir):
    """Return the output of the test's ``job`` for the tables in ``data_dir``."""
    return pending_results[job, data_dir].result()


@pytest.fixture
def alone(pending_results):
    """Wait for the background jobs to finish, so a test's fault injection cannot affect them."""
    wait(pending_results.values())


@pytest.fixture
def duck(data_dir):
    with open_duckdb(data_dir) as connection:
        yield connection


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(settings):
    """Disable partition coalescing and auto-broadcast so small inputs behave like large ones."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
