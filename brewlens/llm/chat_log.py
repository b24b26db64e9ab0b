"""Chat transcripts from event logs, rendered as training text.

A log row is (conv_id, seq, message, kind, role, text). ``start`` opens a message with its
role and ``delta`` appends streamed text; ``edit`` puts its text in place of all before, and
``regenerate`` discards what was there so that new deltas follow. Folding the events of a
message by sequence gives its final text, and the messages of a conversation follow each
other as they were started.

A rendered message is ``<|role|>``, a line break, the text, ``<|end|>`` and a line break. Inside
roles and texts a backslash is put before every character that would complete such a mark,
and before every backslash, so texts can't forge marks and are read back unchanged. The loss
mask covers the texts of the assistant.

Only built-in functions run. Events are first gathered by message, then by conversation, so a
long conversation is folded in many tasks; rendered, it is one value and must fit into a row.

Defined results: an event that is delivered twice counts once; events with equal sequence
numbers follow in the order of kind, role and text, each with NULL first. NULL text and role
count as empty, unknown kinds change nothing, and a message without ``start`` has an empty
role. A NULL conv_id or message is a conversation or message of its own. Extra columns of the
log don't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"
END = "<|end|>\n"
# A backslash, the bar of "<|" and the bracket of "|>".
MARKS = r"\\|(?<=<)\||(?<=\|)>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, MARKS, r"\\$0")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def fold_events(log: DataFrame) -> DataFrame:
    """conv_id, message, seq (of its first event), role and final text."""
    event = F.struct("seq", "kind", "role", "text")
    events = log.groupBy("conv_id", "message").agg(F.array_sort(F.collect_set(event)).alias("events"))

    def fold(text: Column, e: Column) -> Column:
        new = F.coalesce(e["text"], F.lit(""))
        return (F.when(e["kind"] == "delta", F.concat(text, new)).when(e["kind"] == "edit", new)
                 .when(e["kind"] == "regenerate", F.lit("")).otherwise(text))

    opened = F.filter("events", lambda e: e["kind"] == "start")
    return events.select("conv_id", "message", F.get("events", F.lit(0))["seq"].alias("seq"),
                         F.coalesce(F.get(opened, F.lit(0))["role"], F.lit("")).alias("role"),
                         F.aggregate("events", F.lit(""), fold).alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """conv_id, formatted, and loss_spans: first character (from 1) and length of each text
    under the loss mask."""
    parts = messages.select("conv_id", "seq", "message", "role",
                            F.concat(F.lit("<|"), escaped(F.col("role")), F.lit("|>\n")).alias("head"),
                            escaped(F.col("text")).alias("body"))
    before = (Window.partitionBy("conv_id").orderBy("seq", "message")
                    .rowsBetween(Window.unboundedPreceding, -1))
    size = F.length("head") + F.length("body") + len(END)
    placed = parts.withColumn("start", F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head") + 1)
    span = F.struct(F.col("start").cast("int").alias("start"), F.length("body").alias("length"))
    return placed.groupBy("conv_id").agg(
        F.array_join(F.transform(
            F.array_sort(F.collect_list(F.struct("start", F.concat("head", "body", F.lit(END)).alias("part")))),
            lambda x: x["part"]), "").alias("formatted"),
        F.array_sort(F.collect_list(F.when(F.col("role") == LEARNED_ROLE, span))).alias("loss_spans"))


def read_back(formatted: Column) -> Column:
    """The messages of a rendered conversation: array of role and text."""
    parts = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda p: p != "")

    def message(part: Column) -> Column:
        close = F.instr(part, F.lit("|>\n"))
        return F.struct(unescaped(F.substr(part, F.lit(3), close - 3)).alias("role"),
                        unescaped(F.substr(part, close + 3)).alias("text"))

    return F.transform(parts, message)


def masked_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(
        spans, lambda s: unescaped(F.substr(formatted, s["start"], s["length"]))), "")


def conversation_digests(log: DataFrame) -> DataFrame:
    """Render each conversation of an event log and read it back: sizes and digests of its
    turns and of the text under the loss mask."""
    turns = render(fold_events(log)).select(
        "conv_id", "formatted", read_back(F.col("formatted")).alias("turns"),
        masked_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    listed = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return turns.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                        F.sha2(F.array_join(listed, ""), 256).alias("turns_sha256"),
                        F.length("learned").cast("long").alias("loss_chars"),
                        F.sha2("learned", 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
