import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    # The folder holding sf0.001, sf0.01, sf0.1 and odd; there is deliberately no default.
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("martkit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.ansi.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    # Lineage cuts go to a fresh folder of the tests' own when the session names none.
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = str(tmp_path_factory.mktemp("checkpoints"))
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    # Stored tables and loader state of this test session live in a fresh folder.
    session.conf.set("martkit.table.root", str(tmp_path_factory.mktemp("tables")))
    yield session


@pytest.fixture()
def store_root(spark, tmp_path):
    """A fresh table root for one test, set on the session as the shared folder."""
    before = spark.conf.get("martkit.table.root")
    root = str(tmp_path / "tables")
    spark.conf.set("martkit.table.root", root)
    yield root
    spark.conf.set("martkit.table.root", before)
