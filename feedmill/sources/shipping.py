"""Distribute the feedmill package to the executors."""

import io
import uuid
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from feedmill.sources.scratch import create_app_scoped_folder
from feedmill.sources.storage import Location

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make feedmill importable on all executors, including those that join later."""
    # If the package is not a directory, it came from an archive that spark-submit already shipped.
    if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(_PACKAGE_DIR.parent)), source.read_bytes()
            )
    zip_file = (
        Location(spark, create_app_scoped_folder(spark, "code"))
        / f"feedmill-{uuid.uuid4()}.zip"
    )
    zip_file.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_file.uri())
    _shipped_contexts.add(spark.sparkContext)
