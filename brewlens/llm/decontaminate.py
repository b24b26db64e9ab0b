"""Benchmark decontamination: find test passages in training texts.

Texts are lower-cased (A to Z) and split into words of digits, letters and non-ASCII
characters. Every thirteen consecutive words of a benchmark item form a passage; a shorter
item is one passage.
A hash set of all passages travels to every task. Each task slides a window over its
texts and keeps the windows that the set may hold; these are joined to the passages word
for word, so a shared hash never counts.

The set is a bit map of at most ``MAX_BITS`` bits (4 MB), two for each passage, whatever the
size of the benchmark: a very large benchmark only lets more windows through to the join.

Only built-in functions run. The texts are read once, in place; what is shuffled is one
small row for each document and match.

Defined results: NULL texts have no words; items with NULL or empty text match nothing, and
repeated items count once. An item without an id marks words but isn't listed. Documents are
kept one for one, also those that repeat an id. Extra columns of either table don't matter.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path

PASSAGE_WORDS = 13
MAX_BITS = 1 << 25
BITS_PER_PASSAGE = 64
MAX_BROADCAST = 200_000
# A document is contaminated from one word in this many.
CONTAMINATED_SHARE = 20
# Everything but digits, ASCII letters and non-ASCII characters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The normalised words of a text; none for NULL."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATORS)
    return F.array_remove(parts, "")


def starts(count: Column, length: int) -> Column:
    """1-based positions at which a window of ``length`` words fits into ``count`` words."""
    return F.when(count >= length, F.sequence(F.lit(1), count - (length - 1))).otherwise(
        F.array().cast("array<int>"))


def passages(items: DataFrame) -> DataFrame:
    """item_id, length, passage (its words) of every window of the benchmark, once each."""
    split = items.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(PASSAGE_WORDS))
    last = F.size("words") - length + 1
    each = split.select("item_id", "words", length.alias("length"),
                        F.explode(F.sequence(F.lit(1), last)).alias("start"))
    return each.select("item_id", "length",
                       F.slice("words", F.col("start"), F.col("length")).alias("passage")).distinct()


def bit_places(passage_hash: Column, bits: int) -> tuple[Column, Column]:
    """The two bits that stand for a hash in a map of ``bits`` bits, a power of two."""
    return (passage_hash.bitwiseAND(F.lit(bits - 1)),
            F.shiftrightunsigned(passage_hash, 32).bitwiseAND(F.lit(bits - 1)))


def hash_set(found: DataFrame, count: int) -> Callable[[Column], Column]:
    """A test whether a hash may be that of one of the ``count`` passages in ``found``."""
    bits = min(MAX_BITS, max(64, 1 << (BITS_PER_PASSAGE * count).bit_length()))
    places = found.select(F.explode(F.array(*bit_places(F.xxhash64("passage"), bits))).alias("bit"))
    groups = places.groupBy(F.shiftright("bit", 6).alias("group")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(bit & 63))")).alias("members"))
    members = [0] * (bits // 64)
    for row in groups.collect():
        members[row["group"]] = row["members"]
    table = F.split(F.lit(",".join(map(str, members))), ",").cast("array<bigint>")

    def holds(passage_hash: Column) -> Column:
        first, second = (F.getbit(F.get(table, F.shiftright(place, 6).cast("int")),
                                  place.bitwiseAND(F.lit(63)).cast("int")) == 1
                         for place in bit_places(passage_hash, bits))
        return first & second

    return holds


def windows_in(length: int, holds: Callable[[Column], Column]) -> Column:
    """The windows of ``length`` words that the set may hold: start, length, passage."""
    hashed = F.transform(starts(F.size("words"), length), lambda s: F.struct(
        s.alias("start"), F.xxhash64(F.slice("words", s, length)).alias("hash")))
    return F.transform(F.filter(hashed, lambda w: holds(w["hash"])), lambda w: F.struct(
        w["start"].alias("start"), F.lit(length).alias("length"),
        F.slice("words", w["start"], length).alias("passage")))


def covered_words(windows: Column) -> Column:
    """Words inside any of the (start, length) windows."""
    def add(state: Column, w: Column) -> Column:
        end = F.greatest(state["end"], w["start"] + w["length"])
        new = end - F.greatest(state["end"], w["start"])
        return F.struct(end.alias("end"), (state["words"] + F.greatest(new, F.lit(0))).alias("words"))

    none = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
    return F.aggregate(F.array_sort(windows), none, add)["words"].cast("long")


def find_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document of ``docs`` (doc_id, text) the words inside passages of ``items``
    (item_id, text): doc_id, n_words, n_hit, item_ids (sorted as strings), contaminated."""
    found = passages(items)
    sizes = {r["length"]: r["count"] for r in found.groupBy("length").count().collect()}
    count = sum(sizes.values())
    holds = hash_set(found, count)
    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                        words(F.col("text")).alias("words"))
    none = F.array().cast("array<struct<start:int,length:int,passage:array<string>>>")
    hits = texts.select("row", "doc_id", F.size("words").cast("long").alias("n_words"),
                        F.concat(none, *(windows_in(n, holds) for n in sorted(sizes))).alias("hits"))
    # A document without a hit keeps one row, under a key of its own that no passage has.
    each = (hits.select("row", "doc_id", "n_words", F.explode_outer("hits").alias("hit"))
                .select("row", "doc_id", "n_words", "hit.start", "hit.length", F.coalesce(
                    "hit.passage", F.array(F.col("row").cast("string"), F.lit(""))).alias("passage")))
    known = found.groupBy("passage").agg(F.collect_set("item_id").alias("item_ids"))
    matched = each.join(F.broadcast(known) if count <= MAX_BROADCAST else known, "passage", "left")
    hit = F.when(F.col("item_ids").isNotNull(), F.struct("start", "length"))
    per_doc = matched.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        covered_words(F.collect_set(hit)).alias("n_hit"),
        F.array_distinct(F.flatten(F.collect_list("item_ids"))).alias("item_ids"))
    return per_doc.select(
        "doc_id", "n_words", "n_hit",
        F.array_sort(F.col("item_ids").cast("array<string>")).alias("item_ids"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") * CONTAMINATED_SHARE >= F.col("n_words")))
        .alias("contaminated"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its contamination by the benchmark."""
    found = find_contamination(spark.read.parquet(table_path(root, "documents")),
                               spark.read.parquet(table_path(root, "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        "contaminated")


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, columns unchanged."""
    found = find_contamination(docs, items).where("contaminated").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
