"""Row numbering that never puts a large group into one task.

``row_number()`` over ``Window.partitionBy(key)`` sorts every row of a key in a
single task, and a global ``row_number()`` sorts the whole input in one task.
One user, or the whole catalog, can hold a large share of all rows, so both
would stall. Instead the rows are range-partitioned on (key, order) -- a hot key
is spread over several partitions -- and sorted within each partition. Each row's
number is its offset inside its (key, partition) chunk plus the sizes of the
same key's chunks in earlier partitions. The chunk table has at most one row per
(key, partition), so its running totals stay small.

The range-partitioned, tagged rows are checkpointed to the shared checkpoint
folder before they are used twice (for the chunk sizes and for the rows
themselves): both uses must see the same partition of every row, and the cut
lineage also means a lost executor cannot change the numbering.

Most groups are small, though, and a task numbers those fastest by itself. Where
the size of every group is cheap to find out, only the large ones take the way
above; the rest are dealt by key once, without a checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .lookup import ROWS_TOGETHER

PAGE_SIZE = 10


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                name: str = "position", partitions: int | None = None,
                counted: DataFrame | None = None, size: str | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... within each group of ``keys`` in ``order``.

    ``order`` must break every tie within a group (end it with a unique column)
    so that the numbering is the same on every run and after lost tasks.
    Rows with a NULL key are left out. With no keys, rows are numbered globally.

    ``counted`` has the same ``keys`` and about as many rows of each group as ``df``,
    but is cheap to read. With it, groups of up to ``ROWS_TOGETHER`` rows are numbered
    in one task each, and only larger ones are spread over several.
    ``size``, if given, is a column to add with the number of rows in the group.
    """
    keys = list(keys)
    if counted is None:
        return number_ranges(df, keys, order, name, partitions, size, few_groups=not keys)
    # At most one key for each ``ROWS_TOGETHER`` rows: a small table.
    large = F.broadcast(counted.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
                               .where(F.col("_n") > ROWS_TOGETHER).select(*keys))
    some_large = not large.isEmpty()
    small = df.dropna(subset=keys)
    if some_large:
        small = small.join(large, keys, "left_anti")
    group = Window.partitionBy(*keys)
    out = small.withColumn(name, F.row_number().over(group.orderBy(*order)).cast("bigint"))
    if size:
        out = out.withColumn(size, F.count(F.lit(1)).over(group))
    if some_large:
        out = out.unionByName(number_ranges(df.join(large, keys, "left_semi"), keys, order, name,
                                            partitions, size, few_groups=True))
    return out


def number_ranges(df: DataFrame, keys: list[str], order: Sequence[Column], name: str,
                  partitions: int | None, size: str | None, few_groups: bool) -> DataFrame:
    """``number_rows`` for groups of any size, each spread over as many tasks as it takes.
    ``few_groups``: there are hardly more groups than partitions."""
    sort_cols = [F.col(k) for k in keys] + list(order)
    ensure_checkpoint_dir(df.sparkSession)
    # Without an explicit count the range exchange follows the session's shuffle
    # partitions and adaptive execution may merge small ranges.
    ranged = (df.repartitionByRange(partitions, *sort_cols) if partitions
              else df.repartitionByRange(*sort_cols))
    tagged = (ranged
                .sortWithinPartitions(*sort_cols)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_seq", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    chunks = (tagged.groupBy(*keys, "_part")
                    .agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n")))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    if size:
        chunks = chunks.withColumn(size, F.sum("_n").over(Window.partitionBy(*keys)))
    chunks = chunks.drop("_n")
    if few_groups:
        # About one row per partition: a bounded table, safe to broadcast.
        chunks = F.broadcast(chunks)
    out = tagged.join(chunks, [*keys, "_part"])
    out = out.withColumn(name, F.col("_seq") - F.col("_first") + F.col("_before") + F.lit(1))
    return out.drop("_part", "_seq", "_first", "_before")


def with_page(df: DataFrame, position: str = "position", page: str = "page",
              position_in_page: str | None = None, page_size: int = PAGE_SIZE) -> DataFrame:
    """Split an overall position into a page number and, optionally, a position
    within that page (both 1-based)."""
    pos = F.col(position) - 1
    df = df.withColumn(page, (F.floor(pos / page_size) + 1).cast("bigint"))
    if position_in_page:
        df = df.withColumn(position_in_page, (F.pmod(pos, F.lit(page_size)) + 1).cast("int"))
    return df


def requested_page(page_col) -> Column:
    """The page a list request asks for: NULL means the first page."""
    c = F.col(page_col) if isinstance(page_col, str) else page_col
    return F.coalesce(c, F.lit(1))


def page_count(total: Column, page_size: int = PAGE_SIZE) -> Column:
    """Pages a list of ``total`` rows needs: at least one, even when empty."""
    return F.greatest(F.lit(1), F.ceil(total / F.lit(page_size))).cast("bigint")


def assign_ids(df: DataFrame, order: Sequence[Column], start: int, name: str) -> DataFrame:
    """Give rows consecutive ids ``start``, ``start + 1``, ... in ``order`` (which
    must be a total order), numbering in parallel."""
    numbered = number_rows(df, [], order, name="_n")
    return numbered.withColumn(name, (F.lit(start - 1) + F.col("_n")).cast("bigint")).drop("_n")
