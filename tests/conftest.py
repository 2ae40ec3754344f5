import os
import threading
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.scrambling import scramble_tables
from tests.support import write_tables
from tillhouse.session import build_session
from tillhouse.storage.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "4g",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_dir(sample_dir):
    return str(Path(sample_dir).with_name("sf0.01"))


@pytest.fixture(scope="session")
def scrambled_dir(sample_dir, tmp_path_factory):
    return scramble_tables(Path(sample_dir), tmp_path_factory.mktemp("scrambled"))


@pytest.fixture(scope="session")
def empty_dir(spark, sample_dir, tmp_path_factory):
    """Write empty tables plus the sample ``job_parameters``, since statements are rejected without them."""
    job_parameters = pq.read_table(f"{sample_dir}/job_parameters.parquet").to_pylist()
    return write_tables(tmp_path_factory.mktemp("empty"), job_parameters=job_parameters)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def losing_shuffle_output(spark):
    """Simulate executor loss by repeatedly unregistering the executor's shuffle output."""
    spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def remove_shuffle_output():
        for _ in range(12):
            if not stop_event.wait(0.3):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    fault_injector = threading.Thread(target=remove_shuffle_output)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()
