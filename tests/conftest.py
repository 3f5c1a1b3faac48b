import os
from pathlib import Path
from unittest import mock

import pytest
from pyspark.ml.classification import LogisticRegression

from modelkeel.operators.blocks import Blocks
from modelkeel.session import start_session
from tests import brute_force, made_up


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "4g",
        # The tests run many tiny jobs, for which the JVM's optimising compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


def get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the tables in sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def untrained_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("untrained"),
        {**made_up.generate_edge_case_tables(), "train_data": []},
    )


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def training(data_dir) -> list[dict]:
    return brute_force.read(data_dir, "train_data")


@pytest.fixture
def production(data_dir) -> list[dict]:
    return brute_force.read(data_dir, "prod_data")


@pytest.fixture
def settings(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(monkeypatch, settings):
    """Lower all size thresholds so that small tables exercise the code paths for large ones."""
    monkeypatch.setattr("modelkeel.operators.joins.BROADCAST_ROWS", 3)
    monkeypatch.setattr("modelkeel.operators.skew.HOT_KEY_ROWS", 5)
    monkeypatch.setattr("modelkeel.operators.skew.RANGE_ROWS", 4)
    monkeypatch.setattr("modelkeel.operators.vocabulary.COMMON_CATEGORIES", 7)
    monkeypatch.setattr("modelkeel.operators.vocabulary.BROADCAST_CATEGORIES", 2)
    monkeypatch.setattr("modelkeel.sources.csv_files.UNDIVIDED_BYTES", 0)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def packed_sizes(monkeypatch) -> list[int]:
    """Record the row count of each dataset packed for training. Fitting on cached vectors fails the test."""
    row_counts, original_pack = [], Blocks.pack

    def pack_spy(*args):
        blocks = original_pack(*args)
        row_counts.append(sum(blocks.sizes.values()))
        return blocks

    monkeypatch.setattr(Blocks, "pack", pack_spy)
    monkeypatch.setattr(
        LogisticRegression,
        "fit",
        mock.Mock(side_effect=AssertionError("rows were cached as vectors")),
    )
    return row_counts
