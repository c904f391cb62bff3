import os
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Event, Thread

import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.tables import write_source
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import build_session

pytest.register_assert_rewrite("tests.comparing")

MAX_TASK_FAILURES = 25


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session that rejects cross joins and, like a cluster, retries failed tasks."""
    session = build_session(
        "local[*,2]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.crossJoin.enabled": "false",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.buffer.pageSize": "2m",
            "spark.driver.memory": "4g",
            # Thousands of tiny jobs run faster with the optimizing JIT compiler disabled.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
                f"-Xmn512m -Dderby.stream.error.file={os.devnull}"
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_source(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test, then restore the original values."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def losing_shuffles(spark):
    """Simulate executor loss by unregistering all shuffle output once per second."""
    spark_env = spark._jsc.sc().env()
    stop_event = Event()

    def drop_shuffle_outputs() -> None:
        for _ in range(MAX_TASK_FAILURES):
            if not stop_event.wait(1):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    fault_injector = Thread(target=drop_shuffle_outputs)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()


@pytest.fixture
def side_by_side(subtests):
    """Run a check for each case concurrently, since one tiny Spark job leaves most cores idle."""

    def run(check: Callable, cases: Iterable) -> None:
        with ThreadPoolExecutor(6) as pool:
            futures = {case: pool.submit(check, case) for case in cases}
        for case, future in futures.items():
            with subtests.test(case=case):
                future.result()

    return run
