import os

import pytest

from netweave.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("shared")
    return build_session("local[4]", "llm-tests", shuffle_partitions=8, extra={"spark.checkpoint.dir": str(folder)})


@pytest.fixture(scope="session")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
