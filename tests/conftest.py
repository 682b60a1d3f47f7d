import os
import tempfile

import pytest

from ringdex.session import build_session


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


def tables(sf: str = "0.001") -> str:
    """A table folder: a scale factor such as "0.01", or "odd" for the dirty copy."""
    name = sf if sf == "odd" else f"sf{sf}"
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    extra = {}
    # A shared checkpoint folder is a cluster setting; tests only add one when it is unset.
    from pyspark import SparkConf
    if not SparkConf().get("spark.checkpoint.dir", None):
        extra["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="ringdex-test-")
    session = build_session(master="local[*]", shuffle_partitions=8, extra=extra)
    session.sparkContext.setLogLevel("ERROR")
    yield session
