"""Batch functions that run in Python workers."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

PACKAGE = Path(__file__).resolve().parent
ARCHIVE = f"{PACKAGE.name}-workers.zip"


def ship_package(spark: SparkSession) -> None:
    """Send this package's sources to the executors, once for each application, so that
    workers can import it whether or not it is installed there."""
    context = spark.sparkContext
    if not PACKAGE.is_dir() or any(str(f).endswith(ARCHIVE) for f in context.listFiles):
        return
    path = os.path.join(tempfile.mkdtemp(prefix=f"{PACKAGE.name}-"), ARCHIVE)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for file in sorted(PACKAGE.rglob("*.py")):
            archive.write(file, file.relative_to(PACKAGE.parent))
    context.addPyFile(path)


def on_batches(function: Callable, returns: str, *columns: Column) -> Column:
    """Apply ``function``, an iterator of column batches to an iterator of results, as a
    pandas UDF."""
    ship_package(SparkSession.active())
    return F.pandas_udf(function, returns)(*columns)
