import os
import tempfile

import pytest

from netweave.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[2]", "netweave-tests", shuffle_partitions=4)
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="netweave-test-ckpt-")
        session.sparkContext.setCheckpointDir(folder)
        session.conf.set("spark.checkpoint.dir", folder)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.001")


def rows_of(df, cols=None):
    """Rows as sorted tuples of strings, for order-free comparison."""
    pdf = df.toPandas()
    cols = cols or list(pdf.columns)
    return sorted(tuple(str(v) for v in r) for r in pdf[cols].itertuples(index=False))
