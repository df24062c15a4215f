import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from workflux.session import prepare

    work = tempfile.mkdtemp(prefix="workflux-tests-", dir="/tmp")
    session = (SparkSession.builder.master("local[4]").appName("workflux-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.checkpoint.dir", work)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    prepare(session)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root
