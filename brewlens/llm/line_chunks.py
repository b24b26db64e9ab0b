"""Remove passages that documents share, as content-defined chunks of lines.

Texts are cut into chunks of whole lines. A line of at least ``ALONE_WORDS`` words, usually a
paragraph, is cut off on both sides. Among shorter lines, a rolling hash over two lines chooses the
cuts: each place whose hash is the least of some ``WINDOW`` places in a row. So cuts depend on the
lines around them alone, text inserted elsewhere doesn't shift them, and a passage of eight short
lines holds a whole chunk wherever it stands.

Chunks are grouped by their text, which compares all bytes. Those that documents with different ids
hold repeat, and the document with the least id keeps them. In the others, each repeated chunk is
extended line by line, as far as the short lines before and after equal those of the kept one.
What touches forms a run, and runs of at least ``MIN_REPEAT_WORDS`` words are removed; short lines
that many documents happen to share stay.

Only built-in functions run. What is shared by very many documents is counted before it is
shuffled, and joins on chunks can be split by adaptive execution.

Defined results: a NULL text stays NULL, and an empty one empty; blank lines aren't compared. Rows
are kept one for one; rows that repeat both id and text are treated alike. All columns stay, also
those with names used here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .staging import stored

ALONE_WORDS = 8
MIN_REPEAT_WORDS = 40
WINDOW = 3
# The last cut of a passage may leave out so many lines.
EDGE_LINES = WINDOW + 1
# Scripts without spaces: about two Chinese or Japanese characters are a word, and about four
# of Thai, Lao, Burmese or Khmer.
HAN_KANA = r"\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\x{20000}-\x{3ffff}"
SOUTHEAST = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff"
WORD = rf"[^\s{HAN_KANA}{SOUTHEAST}]+|[{HAN_KANA}]{{1,2}}|[{SOUTHEAST}]{{1,4}}"
# In other text with few spaces, so many characters count as a word.
WORD_CHARS = 12


def word_count(text: Column) -> Column:
    """Words between white space; text without spaces counts by its length."""
    return F.greatest(F.regexp_count(text, F.lit(WORD)), (F.length(text) / WORD_CHARS).cast("int"))


def stands_alone(line: Column) -> Column:
    """Whether a line may have ``ALONE_WORDS`` words, by its spaces and bytes."""
    spaces = F.length(line) - F.length(F.translate(line, " \t", ""))
    return (spaces >= ALONE_WORDS - 1) | (F.octet_length(line) >= 5 * ALONE_WORDS)


def cut_texts(docs: DataFrame) -> DataFrame:
    """doc_id, version (a hash of the text), its lines that aren't blank, and the places (from 0)
    of those that start a chunk."""
    filled = F.filter(F.transform(F.split("text", "\n"), lambda x, i: F.struct((i + 1).alias("line"), x.alias("text"))),
                      lambda x: x["text"].rlike(r"\S"))
    lines = docs.where("text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("version"), filled.alias("lines"))
    rolled = F.transform("lines", lambda x, i: F.struct(
        F.xxhash64(x["text"], F.get("lines", i + 1)["text"]).alias("hash"), stands_alone(x["text"]).alias("alone")))
    lines = lines.select("*", rolled.alias("rolled"))

    def starts(x: Column, i: Column) -> Column:
        def less(k: int) -> Column:
            """Whether the hash is less than the one k places on; of equal ones, the first is."""
            other = F.get("rolled", i + k)["hash"]
            return other.isNull() | (x["hash"] <= other if k > 0 else x["hash"] < other)

        least = (less(1) & less(2)) | (less(-1) & less(1)) | (less(-1) & less(-2))
        return (i == 0) | x["alone"] | F.get("rolled", i - 1)["alone"] | least

    places = F.transform("rolled", lambda x, i: F.when(starts(x, i), i))
    return lines.select("doc_id", "version", "lines", "rolled", F.filter(places, lambda i: i.isNotNull()).alias("starts"))


def chunks(docs: DataFrame, surroundings: bool = False) -> DataFrame:
    """doc_id and the text of each chunk. With ``surroundings``, instead of the text its hash and
    size, its place and lines, and the short lines next to it."""
    cut = cut_texts(docs)
    ends = F.transform("starts", lambda start, k: F.struct(
        start.alias("start"), F.coalesce(F.get("starts", k + 1), F.size("lines")).alias("end")))
    each = cut.select("*", F.explode(ends).alias("at")).select("*", "at.*")
    inside = F.slice("lines", F.col("start") + 1, F.col("end") - F.col("start"))
    chunk = F.array_join(F.transform(inside, lambda x: x["text"]), "\n")
    if not surroundings:
        return each.select("doc_id", chunk.alias("chunk"))

    def near(places: list[Column]) -> Column:
        """The lines at these places, up to the first that is missing or stands alone."""
        found = F.lit(None)
        for k in range(len(places), 0, -1):
            whole = F.get("rolled", places[k - 1])["alone"]
            found = F.when(F.coalesce(whole, F.lit(True)), k - 1).otherwise(found if k < len(places) else k)
        return F.slice(F.array(*(F.get("lines", p) for p in places)), F.lit(1), found)

    def numbered(lines: Column) -> Column:
        return F.transform(lines, lambda x: F.struct(x["line"].alias("line"), word_count(x["text"]).alias("words"),
                                                     x["text"].alias("text")))

    own = F.transform(inside, lambda x, i: F.struct((F.col("start") + i).alias("place"), x["line"].alias("line"),
                                                    word_count(x["text"]).alias("words")))
    return each.select(
        "doc_id", "version", F.size("lines").alias("n_lines"), F.xxhash64(chunk).alias("hash"),
        F.octet_length(chunk).alias("size"), "start", "end", own.alias("own"),
        numbered(near([F.col("start") - k for k in range(1, EDGE_LINES + 1)])).alias("before"),
        numbered(near([F.col("end") + k for k in range(EDGE_LINES)])).alias("after"))


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """hash, size and owner (the least doc_id) of the chunks that several ids hold."""
    same_bytes = (chunks(docs).groupBy("chunk").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
                              .select(F.xxhash64("chunk").alias("hash"), F.octet_length("chunk").alias("size"),
                                      "owner", "last"))
    # Should two texts share a hash, neither counts as repeated.
    return (same_bytes.groupBy("hash")
                      .agg(F.count("*").alias("texts"), F.max("size").alias("size"),
                           F.min("owner").alias("owner"), F.max("last").alias("last"))
                      .where("texts = 1 AND owner < last").select("hash", "size", "owner"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id, version, n_lines and the place, number and words of the lines that a document with a
    lesser id has in the same chunk, or next to it."""
    # Joins name the size besides the hash, so that both sides are dealt anew and can be split.
    found = stored(chunks(docs, surroundings=True).join(repeated_chunks(docs), ["hash", "size"]), "repeated-chunks")

    def texts(lines: str) -> Column:
        return F.transform(lines, lambda x: x["text"])

    first = F.struct("version", "start", texts("before").alias("before"), texts("after").alias("after"))
    kept = found.where("doc_id = owner").groupBy("hash").agg(F.first("size").alias("size"), F.min(first).alias("kept"))
    copies = found.where("doc_id > owner").join(kept, ["hash", "size"])

    def equal(side: str, place: Column, step: int) -> Column:
        """The lines on one side that equal those of the kept chunk, from the chunk on."""
        own, others = texts(side), F.col(f"kept.{side}")
        same = F.filter(F.transform(side, lambda x, i: F.struct(
            (place + step * i).alias("place"), x["line"].alias("line"), x["words"].alias("words"),
            (F.slice(own, F.lit(1), i + 1) == F.slice(others, F.lit(1), i + 1)).alias("same"))), lambda x: x["same"])
        return F.transform(same, lambda x: F.struct(x["place"], x["line"], x["words"]))

    lines = F.concat("own", equal("before", F.col("start") - 1, -1), equal("after", F.col("end"), 1))
    return copies.groupBy("doc_id", "version", "n_lines").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(lines)))).alias("repeated"))


def long_runs(lines: str) -> Column:
    """The runs to remove, from their lines in order: first and last line, how many of them aren't
    blank, and words."""
    run = "struct<first:int,last:int,place:int,filled:int,words:int>"
    state_type = f"struct<done:array<{run}>,now:{run}>"

    def closed(state: Column) -> Column:
        now = state["now"]
        return F.when(now["words"] >= MIN_REPEAT_WORDS, F.concat(state["done"], F.array(now))).otherwise(state["done"])

    def grow(state: Column, x: Column) -> Column:
        """Add a line to the run that it follows, or start one."""
        now = state["now"]
        follows = x["place"] == now["place"] + 1
        grown = F.struct(F.when(follows, now["first"]).otherwise(x["line"]), x["line"], x["place"],
                         F.when(follows, now["filled"]).otherwise(0) + 1,
                         F.when(follows, now["words"]).otherwise(0) + x["words"])
        return F.struct(F.when(follows, state["done"]).otherwise(closed(state)), grown).cast(state_type)

    nothing = F.struct(F.array().cast(f"array<{run}>"), F.struct(*map(F.lit, (-2, -2, -2, 0, 0))))
    return F.aggregate(lines, nothing.cast(state_type), grow, closed)


def with_runs(docs: DataFrame) -> DataFrame:
    """doc (the row of ``docs``), runs to remove from it, and how many lines with text are left."""
    runs = repeated_lines(docs).select("doc_id", "version", "n_lines", long_runs("repeated").alias("runs"))
    filled = F.aggregate("runs", F.lit(0), lambda n, r: n + r["filled"])
    runs = runs.select("doc_id", "version", "runs", (F.col("n_lines") - filled).alias("left"))
    whole = docs.select("doc_id", F.xxhash64("text").alias("version"), F.struct(*docs.columns).alias("doc"))
    return whole.join(runs, ["doc_id", "version"], "left").select("doc", "runs", "left")


def shortened() -> Column:
    """The text of ``doc`` without ``runs``."""
    def stays(_: Column, i: Column) -> Column:
        return ~F.exists("runs", lambda r: (i + 1).between(r["first"], r["last"]))

    text = F.col("doc.text")
    return F.when(F.coalesce(F.size("runs"), F.lit(0)) <= 0, text).otherwise(F.array_join(F.filter(F.split(text, "\n"), stays), "\n"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with shortened texts, and the numbers of lines and words removed. These come last,
    as removed_lines and removed_words."""
    def total(size) -> Column:
        return F.coalesce(F.aggregate("runs", F.lit(0), lambda n, r: n + size(r)), F.lit(0)).cast("long")

    columns = [(shortened() if c == "text" else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns]
    return with_runs(docs).select(*columns, total(lambda r: r["last"] - r["first"] + 1).alias("removed_lines"),
                                  total(lambda r: r["words"]).alias("removed_words"))


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return without_repeats(docs)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Documents with shortened texts and their new length; those of which nothing is left go."""
    # The filter needs no text, so none is shortened twice.
    kept = with_runs(docs).where("left IS NULL OR left > 0")
    text = shortened()
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return kept.select(*(new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))
