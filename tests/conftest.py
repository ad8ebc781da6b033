import os
from pathlib import Path

import pytest

from dealmill.session import CHECKPOINT_DIR_SETTING, build_session, settings
from tests import odd_tables
from tests.support import LARGE_SCALE_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "dealmill tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.driver.memory": "4g",
            "spark.sql.codegen.cache.maxEntries": "5000",
            # Checksum files double the cost of the many tiny writes that tests make.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Results must be UTC in any session time zone, so test with an unusual offset.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    if not session.conf.get(CHECKPOINT_DIR_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory containing the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a directory of small edge-case tables with ties, nulls, duplicates and hot keys."""
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["sample", "odd"])
def any_dir(request, spark):
    """Run a test on the sample tables, then on the edge-case tables with the large-scale config."""
    if request.param == "sample":
        yield request.getfixturevalue("data_dir")
    else:
        with settings(spark, LARGE_SCALE_CONF):
            yield request.getfixturevalue("odd_dir")


@pytest.fixture(params=["plain", "split"])
def either_plan(request, spark):
    """Run a test with the default query plans, then with those for hot keys and large tables."""
    with settings(spark, LARGE_SCALE_CONF if request.param == "split" else {}):
        yield
