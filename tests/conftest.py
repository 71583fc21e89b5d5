import os
import tempfile

import pytest

from opsight.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 (and odd), from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="opsight-tests-")
    session = build_session(
        "opsight-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": os.path.join(scratch, "ckpt")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
