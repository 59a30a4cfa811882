from __future__ import annotations

import re
import threading
from contextlib import ExitStack

import pytest
from pyspark.sql import DataFrameWriter

from tests.awkward_data import generate_edge_case_rows
from tests.support import LARGE_TABLE_CONF, session_settings, write_tables
from tillstar.session import build_session
from tillstar.sources.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(session_settings(spark, settings))


@pytest.fixture
def as_if_large(configure):
    configure(LARGE_TABLE_CONF)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def shuffles(monkeypatch, capsys):
    """Capture the input column names of each shuffle in the query plans of the test's Parquet writes."""
    shuffle_columns = []
    write_parquet = DataFrameWriter.parquet
    explain_lock = threading.Lock()

    def explain_and_write(writer, path):
        with explain_lock:
            writer._df.explain("formatted")
            exchange_inputs = re.findall(
                r"\) Exchange\nInput (.*)", capsys.readouterr().out
            )
        shuffle_columns.extend(
            set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs
        )
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return shuffle_columns
