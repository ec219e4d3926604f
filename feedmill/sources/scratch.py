"""Scratch space in the shared folder that `spark.checkpoint.dir` names.

What is written there survives the loss of any executor. It is removed when the application ends,
or earlier at the end of a `scratch_scope`.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager, suppress
from contextvars import ContextVar

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from feedmill.session import is_single_machine
from feedmill.sources.catalog import sql_string_literal, quoted
from feedmill.sources.storage import OwnFolder

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder accessible to all executors and return its path."""
    return create_owned_scratch_folder(spark, label).path


def create_owned_scratch_folder(spark: SparkSession, label: str) -> OwnFolder:
    """Create a scratch folder that the caller can remove before automatic cleanup."""
    folder = _create_folder(spark, label)
    if (scope := _scope.get()) is not None:
        return scope.enter_context(folder)
    folder.remove_at_exit()
    return folder


def create_app_scoped_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch folder that lasts until the application ends, ignoring any active scope."""
    folder = _create_folder(spark, label)
    folder.remove_at_exit()
    return folder.path


def create_scratch_dataset(spark: SparkSession, name: str) -> str:
    """Create a catalog dataset backed by scratch space and return its address.

    `name` is used as is only if the catalog is in-memory and the name is available. Otherwise the
    dataset is created under a unique project so that it cannot be mistaken for a real dataset.
    """
    location = sql_string_literal(create_scratch_folder(spark, "dataset"))
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        with suppress(AnalysisException):
            spark.sql(
                f"CREATE NAMESPACE spark_catalog.{quoted(name)} LOCATION {location}"
            )
            return f"spark_catalog:{name}"
    project = f"trial_{uuid.uuid4().hex}"
    spark.sql(f"CREATE NAMESPACE {quoted(f'{project}__{name}')} LOCATION {location}")
    return f"{project}:{name}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch folders created inside the block on exit."""
    with ExitStack() as stack:
        token = _scope.set(stack)
        try:
            yield
        finally:
            _scope.reset(token)


def _create_folder(spark: SparkSession, label: str) -> OwnFolder:
    return OwnFolder.create(spark, _shared_root(spark), f"feedmill-{label}-")


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_single_machine(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()
