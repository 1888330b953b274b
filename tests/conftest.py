import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tracelake.session import build_session


def data_dir(sf: str = "sf0.01") -> str:
    """Folder of the tables at one scale, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "8g",
    }
    session = build_session("tracelake-tests", master="local[8]", conf=conf)
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tracelake-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
