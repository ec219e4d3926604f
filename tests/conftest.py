import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from feedmill.plans.inputs import INPUT_TABLES
from feedmill.session import build_session, default_settings
from tests.awkward_tables import generate_edge_case_rows
from tests.helpers import LARGE_INPUT_SETTINGS, write_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        local_cores=4,
        settings={
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[4,2]",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Results must not depend on the time zone, so use one with a half-hour offset and DST.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    for table in INPUT_TABLES:
        rows = generate_edge_case_rows(table)
        for part in range(2):
            write_rows(
                f"{table.path(data_dir)}/part-{part}.parquet",
                rows[part::2],
                table.schema,
            )
    return data_dir


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for table in INPUT_TABLES:
        write_rows(table.path(data_dir), [], table.schema)
    return data_dir


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    """Force the large-input code paths on small inputs: disable broadcasts and salt hot keys."""
    with default_settings(spark, LARGE_INPUT_SETTINGS):
        yield


@pytest.fixture
def writes_reading(monkeypatch) -> Callable[[str], int]:
    """Return a function that counts the test's writes so far with inputs at or under a path."""
    write_inputs = []

    def record_inputs(writer, df, original_init=DataFrameWriter.__init__):
        write_inputs.append(df.inputFiles())
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_inputs)
    return lambda path: sum(
        any(path in file for file in files) for files in write_inputs
    )


@pytest.fixture(params=["small", "huge"])
def either_size(request) -> None:
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
