import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from panelwright.session import build_session
from tests.tables import write_dirty_copy

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session("local[*]", SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dirty_copy(Path(sample_dir), tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="module")
def for_selected_jobs(
    request: pytest.FixtureRequest,
) -> Callable[[Callable], dict[str, Future]]:
    """Return a runner that calls a function for each job ``name`` in the module's selected tests.

    Small Spark jobs spend most of their time waiting on stages, so running them concurrently is much
    faster. Each test reads its job's result or exception from the corresponding future.
    """
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and "name" in test.fixturenames
    ]

    def run_concurrently(job_fn: Callable) -> dict[str, Future]:
        job_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
        with ThreadPoolExecutor(max_workers=4) as pool:
            return {name: pool.submit(job_fn, name) for name in job_names}

    return run_concurrently
