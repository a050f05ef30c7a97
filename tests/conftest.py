import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))
# The salt that the sample tables were made with.
os.environ.setdefault("MASTERY_SALT", "test_salt_value")


@pytest.fixture(scope="session")
def spark():
    from mastery.session import build_session

    session = build_session("local[*]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        scratch = tempfile.mkdtemp(prefix="mastery-tests-")
        session.conf.set("spark.checkpoint.dir", scratch)
        session.sparkContext.setCheckpointDir(scratch)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets (no default)."""
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return value


@pytest.fixture()
def scratch(spark):
    """A fresh folder inside the session's shared folder for one test."""
    from mastery.session import new_run_dir

    return new_run_dir(spark, "test")
