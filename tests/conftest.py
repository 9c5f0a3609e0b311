import os

import pytest

from logsift.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = build_session(
        "local[4]",
        "logsift-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            # A fixed, pre-touched heap: the tests start many short jobs, and a
            # heap that keeps growing pays for fresh memory inside each of them.
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-Xms3g -Xmn768m -XX:+AlwaysPreTouch",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")
