"""What all ready-made jobs have in common."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.money import cast_decimals_to_double
from tillstar.operators.cleaning import valid_sales
from tillstar.scratch import materialize, scratch_path
from tillstar.sources.store import Store
from tillstar.sources.tables import read_feed, read_star
from tillstar.warehouse.publish import publish_star

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {}


def job(plan: Job) -> Job:
    """Offer a plan on the command line under its own name, and present its money as ``double``."""

    @functools.wraps(plan)
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return cast_decimals_to_double(plan(spark, data_dir))

    JOBS[plan.__name__] = run
    return run


def new_store(spark: SparkSession) -> Store:
    """An empty store in the shared scratch folder."""
    return Store(spark, scratch_path(spark, "store"))


def clone_warehouse(spark: SparkSession, data_dir: str) -> Store:
    """A scratch store in which the folder's warehouse is published as it is."""
    store = new_store(spark)
    publish_star(store, read_star(spark, data_dir), check=False)
    return store


def materialize_valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's valid sales, for a job that reads them more than once."""
    return materialize(valid_sales(read_feed(spark, data_dir)))
