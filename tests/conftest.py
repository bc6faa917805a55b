import os
from pathlib import Path

import pytest

from barsmith.queries.stages import write_scratch_samples
from barsmith.session import build_session
from barsmith.settings import BROADCAST_ROWS, MIN_SEGMENT_ROWS, preferring
from tests import made_up_data

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("barsmith tests", options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Directory of the smallest provided test dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Directory of synthetic tables covering every type of data quality issue."""
    return made_up_data.write_tables(
        tmp_path_factory.mktemp("odd"), made_up_data.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def trending_dir(tmp_path_factory):
    """Directory of synthetic bars with learnable trends, invalid series and saved models."""
    return made_up_data.write_tables(
        tmp_path_factory.mktemp("trending"), made_up_data.make_trending_tables()
    )


@pytest.fixture(scope="session")
def sample_set(spark, trending_dir):
    """Directory of the samples generated from ``trending_dir``."""
    return write_scratch_samples(spark, trending_dir)


@pytest.fixture
def short_segments(spark):
    """Force short series to be split into segments, as long series are on a cluster."""
    with preferring(spark, {MIN_SEGMENT_ROWS: "20"}):
        yield


@pytest.fixture
def no_broadcast(spark):
    """Treat every per-series table as too large to broadcast."""
    with preferring(
        spark, {BROADCAST_ROWS: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield
