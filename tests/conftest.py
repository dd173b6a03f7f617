import os

import pytest

from quadlake import build_session
from quadlake.operators.ordering import SLICE_ROWS_SETTING
from quadlake.storage.store import BUCKET_KEYS_SETTING
from tests.helpers import write_inputs
from tests.odd_inputs import EdgeCaseInputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        # The JVM's optimising JIT compiler is not worth its overhead on tiny tables.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the time zone, so use one with an unusual offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Allow one retry per task, since a cluster also retries failed tasks.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """A session that forces skew handling and bucketing on small tables, with auto-broadcast off."""
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "5")
    session.conf.set(BUCKET_KEYS_SETTING, "40")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("odd"), **EdgeCaseInputs(seed=1).tables()
    )
