"""Near-duplicate documents by weighted MinHash signatures.

A text is the set of its five-word shingles, each weighted by how often it occurs. Two texts
are linked when their weighted Jaccard similarity is at least ``SIMILARITY``; documents
connected by links form a class.

Signatures follow DartMinHash. Every shingle owns a region as wide as its weight, into which
hashed darts fall at random times, the same darts for every text that has the shingle with
that weight. Each dart belongs to one coordinate of the signature, and the earliest dart of
each coordinate is kept. Two signatures agree at a coordinate with a probability equal to the
similarity.

Coordinates are combined into band keys; texts that share a key are candidates. A group of
copies can hold a third of all documents, so pairs within a key are never listed. Each key
has a hub, the member that shares most keys with others, and members are compared with the
hub only: an original text becomes the hub of its copies. Longer keys inside the bands give
texts that fall out with a hub others to be compared with. Every candidate pair is checked on
the whole texts.

This leaves pairs that share a key but neither a hub nor, so far, a class, such as two versions
of one page among many pages made from one template. Their texts get further keys: of two texts
as similar as ``SIMILARITY``, the rarest shingles of one include a rare shingle of the other
(prefix filtering). Words of a template are common, so two versions of a page have rare shingles
that few others have. Members of these keys are first compared with two hubs, which joins most
classes. Then all pairs of members still in different classes are compared, if they share enough
rare shingles.

Texts with the same bytes are one node from the start. Classes come from repeated star
contraction of the links, as joins and grouped minima over the link table.

Defined results: texts of fewer than five words are one shingle; NULL texts and texts without
words are classes of their own, one for each id. Documents that share an id share a class.
One row is returned for each input row; extra columns don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from ..workers import on_batches, ship_package
from .staging import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_SIZE = 16, 4
COORDINATES = BANDS * BAND_SIZE
SKETCHED_TOGETHER = 200
# Shingles are counted in so many groups to tell rare from common ones. The counts pass through
# the driver; fewer groups cost time, not results.
COUNTERS = 2**17
ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that each bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def unit(x: np.ndarray) -> np.ndarray:
    """Hashes as numbers above 0 and up to 1."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) / 2.0**53


def word_hashes(text: str) -> np.ndarray:
    """A hash of each lower-cased word; characters up to the space separate words."""
    data = np.frombuffer(b" " + text.lower().encode("utf-8", "replace"), np.uint8)
    inside = data > 32
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], np.append(edges, len(data))[1::2][:len(edges[::2])]
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    powers = np.cumprod(np.full(lengths.max(), ODD))
    letters = (data[inside].astype(np.uint64) + np.uint64(1)) * powers[place]
    return mix(np.add.reduceat(letters, np.cumsum(lengths) - lengths))


def shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the text's shingles, ascending, and how often each occurs."""
    words = word_hashes(text or "")
    if not len(words):
        return words, np.zeros(0, np.int64)
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    rolled = np.zeros(n, np.uint64)
    for k in range(min(SHINGLE_WORDS, len(words))):
        rolled = rolled * ODD + words[k:k + n]
    return np.unique(mix(rolled), return_counts=True)


def throw_darts(elements: np.ndarray, weights: np.ndarray, until: np.ndarray):
    """Darts that hit the elements' regions up to the given times: element, dart, time.

    A region is cut into layers from weight 2**n - 1 to 2**(n+1) - 1, and each layer by time
    into cells that expect one dart. A cell's darts depend on the element's hash and the cell
    alone; those beyond the element's weight miss.
    """
    def numbered(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        owner = np.repeat(np.arange(len(counts)), counts)
        return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)

    depth = np.floor(np.log2(weights + 1)).astype(np.int64)
    element, layer = numbered(depth + (weights > 2.0**depth - 1))
    region, slot = numbered(np.ceil(until[element] * 2.0**layer).astype(np.int64))
    element, layer = element[region], layer[region]
    at = mix(mix(elements[element] + layer.astype(np.uint64) * ODD) + slot.astype(np.uint64))
    width, time = 2.0**layer, slot.astype(np.float64)
    end = np.minimum(slot + 1, until[element] * width)
    found = []
    while len(at):
        at = mix(at + ODD)
        time = time - np.log(unit(at))
        near = time < end
        at, time, end, width, element = at[near], time[near], end[near], width[near], element[near]
        place = mix(at ^ ODD)
        hit = (1 + unit(place)) * width - 1 <= weights[element]
        found.append((element[hit], place[hit], time[hit] / width[hit]))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def signatures(sets: list[tuple[np.ndarray, np.ndarray]], size: int = COORDINATES) -> np.ndarray:
    """A row for each weighted set (elements, weights; not empty): the earliest dart of each
    coordinate. Sets in which a coordinate got no dart are thrown at again, for longer."""
    rows, todo = np.zeros((len(sets), size), np.uint64), np.arange(len(sets))
    until = np.array([size * (np.log(size) + 2) / w.sum() for _, w in sets])
    while len(todo):
        owner = np.repeat(todo, [len(sets[i][0]) for i in todo])
        element, dart, time = throw_darts(np.concatenate([sets[i][0] for i in todo]),
                                          np.concatenate([sets[i][1] for i in todo]), until[owner])
        place = owner[element] * size + (dart % np.uint64(size)).astype(np.int64)
        order = np.lexsort((time, place))
        place, first = np.unique(place[order], return_index=True)
        rows.ravel()[place] = dart[order][first]
        todo = todo[np.bincount(place // size, minlength=len(sets))[todo] < size]
        until[todo] *= 2
    return rows


def band_keys(texts: list[str | None]) -> list[np.ndarray | None]:
    """For each text a key for each band, and one for each pair of neighbouring bands."""
    sets = [(x, n.astype(np.float64)) for x, n in map(shingles, texts)]
    full = [i for i, (x, _) in enumerate(sets) if len(x)]
    found: list[np.ndarray | None] = [None] * len(sets)
    if full:
        bands = signatures([sets[i] for i in full]).reshape(-1, BANDS, BAND_SIZE)
        key = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(full), 1))
        for k in range(BAND_SIZE):
            key = mix(key * ODD + bands[:, :, k])
        keys = np.hstack([key, mix(key * ODD + np.roll(key, 1, axis=1))]).view(np.int64)
        for i, row in zip(full, keys, strict=True):
            found[i] = row
    return found


def similarity(a: str | None, b: str | None) -> float:
    """Weighted Jaccard similarity of the shingles of two texts."""
    (x, n), (y, m) = shingles(a), shingles(b)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    shared = int(np.minimum(n[i], m[j]).sum())
    return shared / max(int(n.sum() + m.sum()) - shared, 1)


def keys_of(text: Column) -> Column:
    def keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = [texts.iloc[i:i + SKETCHED_TOGETHER] for i in range(0, len(texts), SKETCHED_TOGETHER)]
            yield pd.Series([keys for part in rows for keys in band_keys(list(part))], dtype=object)

    return on_batches(keys, "array<bigint>", text)


def similarity_of(a: Column, b: Column) -> Column:
    def compared(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for left, right in batches:
            yield pd.Series(list(map(similarity, left, right)), dtype="float64")

    return on_batches(compared, "double", a, b)


def shared_keys(nodes: DataFrame) -> DataFrame:
    """key, place, node and hub for each key that several nodes have; ``nodes`` has node and keys."""
    # Joins below name the place of a key besides the key: its tables are dealt anew for the
    # join, which lets adaptive execution split the rows of a very common key.
    each = nodes.select("node", F.posexplode("keys").alias("place", "key"))
    shared = each.groupBy("key").agg(F.first("place").alias("place"), F.count("*").alias("n"))
    members = stored(each.join(shared.where("n > 1"), ["key", "place"]), "shared-keys")
    central = members.groupBy("node").agg(F.sum("n").alias("reach"))
    hubs = (members.join(central, "node").groupBy("key")
                   .agg(F.first("place").alias("place"),
                        F.max(F.struct("reach", -F.col("node"))).alias("top")))
    hubs = stored(hubs.select("key", "place", (-F.col("top.col2")).alias("hub")), "hubs")
    return members.join(hubs, ["key", "place"])


def unsettled(shared: DataFrame, classes: DataFrame) -> DataFrame:
    """node and root of the members of keys that hold, besides the hub, several classes."""
    # Who shares a longer key also shares the keys of its bands.
    others = shared.where((F.col("place") < BANDS) & (F.col("n") > 2) & (F.col("node") != F.col("hub")))
    placed = others.join(classes, "node", "left").select(
        "key", "place", "node", F.coalesce("root", "node").alias("root"))
    mixed = (placed.groupBy("key").agg(F.first("place").alias("place"), F.min("root").alias("least"),
                                       F.max("root").alias("greatest")).where("least < greatest"))
    return placed.join(mixed, ["key", "place"]).select("node", "root").distinct()


def occurrences(text: str | None) -> np.ndarray:
    """A hash of each shingle's first, second, ... occurrence: as sets, these are as similar as
    the weighted shingles."""
    elements, counts = shingles(text)
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return mix(np.repeat(elements, counts) + nth.astype(np.uint64) * ODD)


def counters(texts: DataFrame) -> np.ndarray:
    """How many shingles of the texts fall to each counter."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(total, (occurrences(text) % np.uint64(COUNTERS)).astype(np.int64), 1)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"counter": used, "n": total[used]})

    ship_package(texts.sparkSession)
    found = (texts.select("text").mapInPandas(counted, "counter long, n long")
                  .groupBy("counter").agg(F.sum("n").alias("n")).toPandas())
    total = np.zeros(COUNTERS, np.int64)
    total[found["counter"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return total


def rarest(text: str | None, common: np.ndarray) -> tuple[int, np.ndarray]:
    """The number of shingles, and the rarest of them, rarest first: so many that a similar text
    can't lack them all."""
    found = occurrences(text)
    order = np.lexsort((found, common[(found % np.uint64(COUNTERS)).astype(np.int64)]))
    needed = int(np.ceil(SIMILARITY * len(found) - 1e-6))
    return len(found), found[order[:len(found) - needed + 1]].view(np.int64)


def rarest_of(text: Column, common: Broadcast) -> Column:
    def rare(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([rarest(t, common.value) for t in texts], columns=["size", "rare"])

    return on_batches(rare, "size int, rare array<bigint>", text)


def rare_shingles(texts: DataFrame) -> DataFrame:
    """node, size and rare, see ``rarest``, of ``texts`` (node and text)."""
    common = texts.sparkSession.sparkContext.broadcast(counters(texts))
    return stored(texts.select("node", rarest_of(F.col("text"), common).alias("r"))
                       .select("node", "r.*"), "rare-shingles")


def shared_shingles(rare: DataFrame, classes: DataFrame) -> DataFrame:
    """node, root, size, shingle and its place ``at`` for the rare shingles that several classes have."""
    # As with keys, a second column has the tables dealt anew for the join.
    rooted = rare.join(classes, "node", "left").withColumn("root", F.coalesce("root", "node"))
    each = (rooted.select("node", "root", "size", F.posexplode("rare").alias("at", "shingle"))
                  .withColumn("part", F.pmod("shingle", F.lit(1000))))
    mixed = (each.groupBy("shingle").agg(F.first("part").alias("part"), F.min("root").alias("least"),
                                         F.max("root").alias("greatest")).where("least < greatest"))
    return stored(each.join(mixed.select("shingle", "part"), ["shingle", "part"]), "shared-shingles")


def may_be_similar(size: Column, at: Column, other_size: Column, other_at: Column) -> Column:
    """Whether two texts can share enough if this shingle is their first in common."""
    needed = SIMILARITY / (1 + SIMILARITY) * (size + other_size)
    return F.least(size - at, other_size - other_at) >= needed - 1e-6


def pairs_with_hubs(shared: DataFrame) -> DataFrame:
    """Pairs (node, hub) of different classes that may be similar enough, from comparing all members
    of a rare shingle with two hubs. This joins most classes that belong together."""
    # The text that shares most shingles with others, and the one that shares fewest, which the
    # others' class may have left out.
    reach = shared.groupBy("node").agg(F.count("*").alias("reach"))
    member = F.struct("reach", "node", "root", "size", "at")
    hubs = (shared.join(reach, "node").groupBy("shingle")
                  .agg(F.first("part").alias("part"), F.array(F.max(member), F.min(member)).alias("hubs"))
                  .select("shingle", "part", F.explode("hubs").alias("hub")))
    return (shared.join(hubs, ["shingle", "part"])
                  .where((F.col("root") != F.col("hub.root"))
                         & may_be_similar(F.col("size"), F.col("at"), F.col("hub.size"), F.col("hub.at")))
                  .select(F.least("node", "hub.node").alias("node"), F.greatest("node", "hub.node").alias("hub"))
                  .distinct())


def close_pairs(shared: DataFrame, rare: DataFrame) -> DataFrame:
    """All pairs (node, hub) of different classes that may be similar enough."""
    # Members of a shingle's largest class needn't be compared with each other.
    largest = (shared.groupBy("shingle", "root").agg(F.first("part").alias("part"), F.count("*").alias("n"))
                     .groupBy("shingle").agg(F.first("part").alias("part"), F.max_by("root", "n").alias("largest")))
    members = stored(shared.join(largest, ["shingle", "part"]), "shingles-by-class")
    others = members.where("root != largest").select(
        "shingle", "part", *[F.col(c).alias(f"other_{c}") for c in ("node", "root", "size", "at")])
    pairs = (members.join(others, ["shingle", "part"])
                    .where((F.col("root") != F.col("other_root"))
                           & ((F.col("root") == F.col("largest")) | (F.col("node") < F.col("other_node")))
                           & may_be_similar(F.col("size"), F.col("at"), F.col("other_size"), F.col("other_at")))
                    .select(F.least("node", "other_node").alias("node"), F.greatest("node", "other_node").alias("hub"))
                    .distinct())
    # The text whose rare shingles end first has all that it shares up to there among the other's
    # rare ones; only its remaining shingles can add to these.
    a, b = (rare.select(F.col("node").alias(n), F.struct("size", "rare").alias(f"{n}_has")) for n in ("node", "hub"))
    both = pairs.join(a, "node").join(b, "hub")
    rest = F.greatest(*[F.col(f"{n}_has.size") - F.size(f"{n}_has.rare") for n in ("node", "hub")])
    most = F.size(F.array_intersect("node_has.rare", "hub_has.rare")) + rest
    needed = SIMILARITY / (1 + SIMILARITY) * (F.col("node_has.size") + F.col("hub_has.size"))
    return both.where(most >= needed - 1e-6).select("node", "hub")


def verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose texts are similar enough."""
    texts = docs.select("doc_id", "text")
    both = (pairs.join(texts.toDF("node", "node_text"), "node")
                 .join(texts.toDF("hub", "hub_text"), "hub"))
    close = both.where(similarity_of(F.col("node_text"), F.col("hub_text")) >= SIMILARITY)
    return close.select("node", "hub")


def components(links: DataFrame) -> DataFrame:
    """node, root: the least node connected with each node that has a link.

    Large and small star steps in turn: all neighbours of a node move to its least
    neighbour, until every node hangs on its root.
    """
    def star(edges: DataFrame) -> DataFrame:
        """Link the larger neighbours of every node, and the node, to the least of all."""
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        return larger.union(least.select("a", "root")).where("a != b").distinct()

    def small_star(edges: DataFrame) -> DataFrame:
        """Link the smaller neighbours of every node, and the node, to the least of them."""
        down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("root"))
        moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        return moved.union(least.select("a", "root")).where("a != b").distinct()

    edges, before = stored(links.toDF("a", "b"), "links"), None
    while True:
        edges = stored(small_star(star(edges)), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if state == before:
            return edges.toDF("node", "root")
        before = state


def duplicate_class_of(docs: DataFrame) -> DataFrame:
    """doc_id and class_id, the least doc_id of its class, for each row of ``docs``."""
    sketched = stored(docs.select("doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("digest"),
                                  F.length("text").alias("length"), keys_of(F.col("text")).alias("keys")), "signatures")
    with_words = sketched.where("keys IS NOT NULL")
    texts = with_words.groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.first("length").alias("length"), F.first("keys").alias("keys"))
    shared = shared_keys(texts)
    links = verified(shared.where("node != hub").select("node", "hub").distinct(), docs)
    copies = (with_words.select("digest", "length", "doc_id")
                        .join(texts.select("digest", "length", "node"), ["digest", "length"])
                        .where("doc_id != node").select("doc_id", "node"))
    classes = components(links.union(copies))
    apart = stored(docs.select(F.col("doc_id").alias("node"), "text")
                       .join(unsettled(shared, classes).select("node"), "node"), "unsettled")
    if not apart.isEmpty():
        texts, rare = apart.withColumnRenamed("node", "doc_id"), rare_shingles(apart)
        for pairs in (pairs_with_hubs, lambda shared: close_pairs(shared, rare)):
            more = stored(verified(pairs(shared_shingles(rare, classes)), texts), "more-links")
            if not more.isEmpty():
                classes = components(classes.union(more))
    return (sketched.select("doc_id").join(classes.toDF("doc_id", "root"), "doc_id", "left")
                    .select("doc_id", F.coalesce("root", "doc_id").alias("class_id")))


def duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return duplicate_class_of(spark.read.parquet(table_path(root, "documents")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The document with the least id of every class, columns unchanged."""
    others = duplicate_class_of(docs).where("doc_id != class_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)
