"""CSV files in storage, handled whole: storing them, and reading their records with the
lines on which they start.

Spark's own CSV reader tells neither on which line a record starts nor an absent value from
empty text, and both matter when a file is checked before it is loaded. A file of the bulk
loader has a few thousand lines, so one task reads a file and Spark spreads the files.
"""

from __future__ import annotations

import csv
import io
import os
import re
import uuid
from collections.abc import Iterable, Iterator

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..workers import ship_package
from .publish import _fs


def store_files(files: DataFrame, folder: str) -> None:
    """Write the content of each row of ``files`` (file_id, content) unchanged as
    ``<folder>/<file_id>.csv``. A file appears whole or not at all, so repeated tasks do no harm."""
    system, path = _fs(files.sparkSession, folder)
    system.mkdirs(path)
    uri = system.makeQualified(path).toString()

    def write(rows: Iterable[Row]) -> None:
        target, base = FileSystem.from_uri(uri)
        for row in rows:
            part = os.path.join(base, f"_{uuid.uuid4().hex}")
            with target.open_output_stream(part) as out:
                out.write((row["content"] or "").encode("utf-8"))
            target.move(part, os.path.join(base, f"{row['file_id']}.csv"))

    ship_package(files.sparkSession)
    files.select("file_id", "content").where("file_id IS NOT NULL").foreachPartition(write)


def records(content: str) -> Iterator[tuple[int, list[str | None] | None]]:
    """The starting line and the fields of each record after the header line. A field with
    nothing in it is None, ``""`` is empty text. A record that breaks the format has None for
    its fields and is the last."""
    body = content.partition("\n")[2]
    # Python's reader takes a lone carriage return for a line end, so it is replaced meanwhile.
    stand_in = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in body)
    body = re.sub(r"\r(?!\n)", stand_in, body)
    csv.field_size_limit(max(csv.field_size_limit(), len(body)))
    reader = csv.reader(io.StringIO(body, newline="\n"), strict=True, quoting=csv.QUOTE_NOTNULL)
    while True:
        line = reader.line_num + 2
        try:
            fields = next(reader)
            yield line, [f and f.replace(stand_in, "\r") for f in fields]
        except StopIteration:
            return
        except csv.Error:
            yield line, None
            return


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """(file_id, line_no, fields) of all files below ``folder``, see ``records``."""
    name = F.regexp_extract("_metadata.file_name", r"^(-?[0-9]+)\.csv$", 1)
    files = spark.read.text(folder, wholetext=True).select(
        name.cast("bigint").alias("file_id"), F.make_valid_utf8("value").alias("content"))

    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_id, content in zip(batch["file_id"], batch["content"], strict=True):
                found = [(file_id, line, fields) for line, fields in records(content)]
                yield pd.DataFrame(found, columns=["file_id", "line_no", "fields"])

    ship_package(spark)
    return files.mapInPandas(parsed, "file_id bigint, line_no bigint, fields array<string>")
