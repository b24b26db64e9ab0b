"""All-or-nothing publication of table versions.

A published table is a folder of immutable versions plus a commit log::

    <table>/v-<n>/        Parquet files of version n, written by Spark
    <table>/_commits/<n>  an empty marker created once version n is checked

Readers take the highest version with a marker, so they see the previous
version until the marker of the next one exists, and never a partial write.
A run that stops before its marker leaves an unmarked folder that no reader
sees; a rerun writes a fresh version. Several tables can be published together
with one marker naming all of them (``publish_together``).

Appends add rows without rewriting the table: the new rows form a version of
their own whose marker ``<n>.<token>.append`` names the batch they came from.
Readers see the latest full version plus every later append. An append whose
batch token is already committed is skipped, so a rerun after a stop adds no
row twice.

A table can also start from files that already exist elsewhere: ``adopt``
commits a version whose marker records the source folder, so serving a stored
table never requires copying it.

Creating one small file is atomic on HDFS and object stores alike; the marker is
created with the Hadoop FileSystem API that Spark itself uses.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _jpath(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Full versions, written or adopted, oldest first."""
    fs, _ = _fs(spark, table)
    log = _jpath(spark, os.path.join(table, COMMITS))
    if not fs.exists(log):
        return []
    out = []
    for status in fs.listStatus(log):
        name = status.getPath().getName()
        if name.isdigit():
            out.append(int(name))
        elif name.endswith(".adopt") and name.split(".")[0].isdigit():
            out.append(int(name.split(".")[0]))
    return sorted(out)


def _adopted_source(spark: SparkSession, table: str, version: int) -> str | None:
    fs, _ = _fs(spark, table)
    marker = _jpath(spark, os.path.join(table, COMMITS, f"{version}.adopt"))
    if not fs.exists(marker):
        return None
    stream = fs.open(marker)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def adopt(spark: SparkSession, table: str, source: str) -> int:
    """Commit the existing Parquet data at ``source`` as the first version of
    ``table`` without copying it. The source must stay unchanged while served."""
    if current_version(spark, table) is not None:
        raise RuntimeError(f"{table} already has a version")
    version = _next_version(spark, table)
    fs, _ = _fs(spark, table)
    marker = _jpath(spark, os.path.join(table, COMMITS, f"{version}.adopt"))
    fs.mkdirs(marker.getParent())
    tmp = _jpath(spark, os.path.join(table, COMMITS, f"_{version}.adopt.tmp"))
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(source.encode("utf-8")))
    finally:
        out.close()
    # The rename makes the marker appear whole.
    if not fs.rename(tmp, marker):
        raise RuntimeError(f"could not commit adopted version of {table}")
    return version


def committed_appends(spark: SparkSession, table: str) -> list[tuple[int, str]]:
    """``(version, batch token)`` of committed appends, oldest first."""
    fs, _ = _fs(spark, table)
    log = _jpath(spark, os.path.join(table, COMMITS))
    if not fs.exists(log):
        return []
    out = []
    for status in fs.listStatus(log):
        parts = status.getPath().getName().split(".")
        if len(parts) == 3 and parts[0].isdigit() and parts[2] == "append":
            out.append((int(parts[0]), parts[1]))
    return sorted(out)


def current_version(spark: SparkSession, table: str) -> int | None:
    versions = committed_versions(spark, table)
    return versions[-1] if versions else None


def version_path(table: str, version: int) -> str:
    return os.path.join(table, f"v-{version}")


def read_published(spark: SparkSession, table: str, schema=None) -> DataFrame:
    """The table as readers see it: its latest full version and later appends."""
    v = current_version(spark, table)
    if v is None:
        raise FileNotFoundError(f"no committed version of {table}")
    base = _adopted_source(spark, table, v) or version_path(table, v)
    paths = [base] + [version_path(table, a) for a, _ in committed_appends(spark, table) if a > v]
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*paths)


def _next_version(spark: SparkSession, table: str) -> int:
    # Time-based and above every existing version, so a rerun never reuses the
    # folder of a run that stopped half-way.
    last = max([current_version(spark, table) or 0]
               + [a for a, _ in committed_appends(spark, table)])
    return max(last + 1, int(time.time() * 1000))


def _commit(spark: SparkSession, table: str, version: int, suffix: str = "") -> None:
    fs, _ = _fs(spark, table)
    marker = _jpath(spark, os.path.join(table, COMMITS, f"{version}{suffix}"))
    fs.mkdirs(marker.getParent())
    # createNewFile fails rather than overwrite: one commit per version.
    if not fs.createNewFile(marker):
        raise RuntimeError(f"version {version} of {table} was already committed")


def stage(spark: SparkSession, df: DataFrame, table: str, key: str | None = None,
          expected_rows: int | None = None) -> tuple[int, int]:
    """Write ``df`` as a new, not yet visible version and check it.

    The check reads the written files back: the row count must match
    ``expected_rows`` when given, and ``key`` (if given) must be unique and
    non-NULL. Returns ``(version, rows)``; raises without committing on failure.
    """
    version = _next_version(spark, table)
    path = version_path(table, version)
    df.write.mode("errorifexists").parquet(path)
    written = spark.read.parquet(path)
    stats = written.agg(F.count(F.lit(1)).alias("n"),
                        *([F.countDistinct(key).alias("k"),
                           F.count(F.when(F.col(key).isNull(), True)).alias("z")] if key else []))
    row = stats.first()
    if expected_rows is not None and row["n"] != expected_rows:
        raise RuntimeError(f"staged {row['n']} rows for {table}, expected {expected_rows}")
    if key and (row["k"] != row["n"] or row["z"] != 0):
        raise RuntimeError(f"key {key} of staged {table} is not unique and non-NULL")
    return version, row["n"]


def publish(spark: SparkSession, df: DataFrame, table: str, key: str | None = None,
            expected_rows: int | None = None) -> int:
    """Write, check and atomically switch readers of ``table`` to ``df``."""
    version, _ = stage(spark, df, table, key, expected_rows)
    _commit(spark, table, version)
    return version


def publish_together(spark: SparkSession, frames: dict[str, DataFrame], root: str,
                     keys: dict[str, str] | None = None) -> int:
    """Publish several tables below ``root`` as one step: every table's version is
    staged and checked first, then one marker in ``<root>/_commits`` names the
    set. Readers use ``read_published_set``."""
    keys = keys or {}
    version = _next_version(spark, root)
    for name, df in frames.items():
        path = version_path(os.path.join(root, name), version)
        df.write.mode("errorifexists").parquet(path)
        if keys.get(name):
            w = spark.read.parquet(path)
            r = w.agg(F.count(F.lit(1)).alias("n"), F.countDistinct(keys[name]).alias("k")).first()
            if r["n"] != r["k"]:
                raise RuntimeError(f"key {keys[name]} of staged {name} is not unique")
    _commit(spark, root, version)
    return version


def read_published_set(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    v = current_version(spark, root)
    if v is None:
        raise FileNotFoundError(f"no committed version below {root}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(version_path(os.path.join(root, name), v))


def append(spark: SparkSession, df: DataFrame, table: str, token: str) -> int | None:
    """Append ``df`` to a published table as one step, once per batch ``token``
    (letters, digits, '-' and '_'). Returns the new version, or None when the
    batch was already appended."""
    if any(t == token for _, t in committed_appends(spark, table)):
        return None
    if current_version(spark, table) is None:
        raise FileNotFoundError(f"no committed version of {table} to append to")
    version = _next_version(spark, table)
    df.write.mode("errorifexists").parquet(version_path(table, version))
    _commit(spark, table, version, f".{token}.append")
    return version


def compact(spark: SparkSession, table: str, max_appends: int = 50, schema=None) -> int | None:
    """Fold the appends after the latest full version into a new full version once
    there are more than ``max_appends`` of them, so readers open few folders.
    Later appends keep working; readers switch in one step as for ``publish``.
    Returns the new version, or None when there was nothing to do."""
    current = current_version(spark, table)
    if current is None:
        return None
    pending = [a for a, _ in committed_appends(spark, table) if a > current]
    if len(pending) <= max_appends:
        return None
    return publish(spark, read_published(spark, table, schema), table)
