import os
import uuid
from pathlib import Path

import pytest

from filequay import Warehouse, get_session
from tests.odd_archive import write_edge_case_archive
from tests.support import open_archive


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone far from UTC to expose unintended timestamp conversions."""
    folder = tmp_path_factory.mktemp("spark")
    session = get_session(
        "local[*]",
        {
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(folder / "work"),
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "raw tables"))


@pytest.fixture
def landing(tmp_path):
    """Create an empty landing folder with glob characters in its name."""
    folder = tmp_path / "landing [1]"
    folder.mkdir()
    return folder


@pytest.fixture
def settings(spark):
    """Override the session configuration for one test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def small_archive():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def archive(small_archive, tmp_path_factory):
    """Create a copy of the smallest archive with edge-case rows and files added."""
    return write_edge_case_archive(
        Path(small_archive), tmp_path_factory.mktemp("archive")
    )


@pytest.fixture(scope="session")
def duck(archive):
    return open_archive(archive)
