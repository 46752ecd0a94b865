import os

import pytest

from erario.session import build_session
from erario.sources.store import Store
from tests.builders import write_export
from tests.support import collect_sorted_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    # The test tables are tiny, so these settings minimize Spark's per-job overhead.
    memory_options = "-XX:+UseParallelGC -Xmn500m -XX:MetaspaceSize=512m"
    java_options = (
        f"{memory_options} -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"
    )
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.buffer.pageSize": "2m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "200",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{java_options} -Dderby.stream.error.file={temp_dir / 'derby.log'}",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample export sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def run(spark, tmp_path_factory):
    """Provide a helper that runs a job on an export of the given rows and returns the result as sorted tuples."""

    def run_job(job, rows_by_table, *columns):
        return collect_sorted_rows(
            job(spark, write_export(tmp_path_factory.mktemp("export"), rows_by_table)),
            *columns,
        )

    return run_job


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def scattered_spark(spark):
    """Return a session with partition coalescing and automatic broadcast joins disabled, to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
