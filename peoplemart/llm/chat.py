"""Conversations as training text with a mask of what a model learns to say."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A block of one role: header, its texts, end.  Texts of one role in a row share a block.
HEADER, NEXT, END = "<|@{role}|>", "<|+>", "<|/>"
#: Every mark starts with ``<|`` and a header ends with ``|>``, so both are
#: escaped inside texts and roles, after the escape sign itself.
ESCAPES = (("␛", "␛e"), ("<|", "␛l|"), ("|>", "␛g>"))


def escaped(text: Column) -> Column:
    for plain, code in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for sign, code in (("|", "␛g"), ("<", "␛l"), ("␛", "␛e")):
        text = F.replace(text, F.lit(code), F.lit(sign))
    return text


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """(conv_id, blocks, segments, formatted) of each conversation in (conv_id, turn, role, text).

    Turns are sorted by number, then role and text, so repeated and tied
    turns all stay and have one order.  Neighbours of one role are merged
    into a block.  ``formatted`` is the text of all ``segments`` in a row;
    those with ``loss`` are what the model learns: each text of the learned
    role, without any mark.  A null role or text is empty; turns without a
    conversation id make up one conversation without an id.

    Every turn is handled once, by expressions on arrays; a conversation is
    one row, so it has to fit into memory, as its formatted text does.
    """
    nothing = F.lit("")
    row = F.struct("turn", F.coalesce("role", nothing).alias("role"), F.coalesce("text", nothing).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))

    places = F.sequence(F.lit(1), F.size("turns"))
    starts = F.filter(places, lambda i: (i == 1) | (F.element_at("turns", i)["role"] != F.element_at(
        "turns", F.greatest(i - 1, F.lit(1)))["role"]))
    ends = F.concat(F.slice("starts", 2, F.size("starts")), F.array(F.size("turns") + 1))
    blocks = F.transform(F.arrays_zip(F.col("starts").alias("start"), ends.alias("end")), lambda b: F.struct(
        F.element_at("turns", b["start"])["role"].alias("role"),
        F.transform(F.slice("turns", b["start"], b["end"] - b["start"]), lambda t: t["text"]).alias("texts")))

    no, before, after = F.lit(False), *HEADER.split("{role}")
    segments = F.flatten(F.transform("blocks", lambda b: F.concat(
        F.flatten(F.transform(b["texts"], lambda text, i: F.array(
            _segment(F.when(i == 0, F.concat(F.lit(before), escaped(b["role"]), F.lit(after))).otherwise(NEXT), no),
            _segment(escaped(text), b["role"] == learned_role)))),
        F.array(_segment(F.lit(END), no)))))
    return (sorted_turns.withColumn("starts", starts).withColumn("blocks", blocks)
            .withColumn("segments", segments)
            .select("conv_id", "blocks", "segments",
                    F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted")))


def read_turns(formatted: str = "formatted") -> Column:
    """The turns (role, text) that a formatted conversation was made from."""
    quote = "\\Q{}\\E".format
    blocks = F.filter(F.split(formatted, quote(END)), lambda b: b != "")
    before, after = HEADER.split("{role}")

    def turns(block: Column) -> Column:
        cut = F.instr(block, after)
        role = unescaped(F.substring(block, F.lit(len(before) + 1), cut - len(before) - 1))
        texts = F.split(F.substring(block, cut + len(after), F.length(block)), quote(NEXT))
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescaped(text).alias("text")))
    return F.flatten(F.transform(blocks, turns))


def learned_text(segments: str = "segments") -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def digests(formatted: DataFrame) -> DataFrame:
    """Counts and checksums per conversation, read back from its formatted text and mask."""
    turns = F.transform(F.col("turns"), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (formatted.withColumn("turns", read_turns()).withColumn("learned", learned_text())
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
