import os
import tempfile

import pytest

from yieldlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("yieldlens-tests", master="local[4]",
                            extra_conf={"spark.sql.shuffle.partitions": "8",
                                        "spark.default.parallelism": "4"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
