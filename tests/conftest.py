import os
import tempfile

import pytest

from pagesignals import session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="pagesignals-test-")
    s = (
        session.builder("local[4]", "pagesignals-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.checkpoint.dir", ckpt)
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
