import os

import pytest

from folio.session import build_session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def sf01(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "folio-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "4",
              "spark.default.parallelism": "4",
              "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints"))})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
