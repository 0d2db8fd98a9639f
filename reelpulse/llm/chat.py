"""Conversations as training text, with Spark expressions only.

A conversation becomes one text of marked blocks::

    <s>user<text>first question<part>second question</s><s>assistant<text>answer</s>

Neighbouring turns of one role share a block; ``<part>`` keeps them apart. A
control string inside a text or a role gets a backslash after its first
character (one more than it had), so texts can't forge turns and read back
exactly. ``[INST]`` and ``[/INST]`` are escaped too, because models trained on
other templates know them as control strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, TEXT, PART, END = "<s>", "<text>", "<part>", "</s>"
_CONTROL = r"(/?s>|text>|part>|/?INST\])"
LEARNED_ROLES = ("assistant",)


def escaped(text: Column) -> Column:
    """``text`` with every control string disarmed."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_CONTROL}", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """The inverse of ``escaped``."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_CONTROL}", r"$1$2$3")


def merged_blocks(turns: Column) -> Column:
    """Neighbouring turns of one role as one struct of ``role`` and ``texts``.

    ``turns`` is a sorted array of structs with ``role`` and ``text``. Every turn
    is copied once, however many there are.
    """
    size = F.size(turns)
    opens = F.filter(F.sequence(F.lit(0), size - 1), lambda at: (at == 0) | (
        F.get(turns, at).getField("role") != F.get(turns, at - 1).getField("role")))

    def block(first: Column, at: Column) -> Column:
        after = F.coalesce(F.get(opens, at + 1), size)
        own = F.slice(turns, first + 1, after - first)
        return F.struct(F.get(turns, first).getField("role").alias("role"),
                        F.transform(own, lambda turn: turn.getField("text")).alias("texts"))

    return F.transform(opens, block)


def _segment(text: Column, learned: Column) -> Column:
    return F.struct(text.alias("text"), learned.alias("learned"))


def segments_of(blocks: Column, learned_roles: tuple[str, ...] = LEARNED_ROLES) -> Column:
    """The pieces of the formatted text in order, each with its place under the loss mask."""
    no = F.lit(False)

    def pieces(block: Column) -> Column:
        learned = block.getField("role").isin(*learned_roles)
        head = F.concat(F.lit(BEGIN), escaped(block.getField("role")), F.lit(TEXT))
        texts = F.flatten(F.transform(block.getField("texts"), lambda text, at: F.array(
            _segment(F.when(at > 0, F.lit(PART)).otherwise(F.lit("")), no), _segment(escaped(text), learned))))
        return F.concat(F.array(_segment(head, no)), texts, F.array(_segment(F.lit(END), no)))

    return F.flatten(F.transform(blocks, pieces))


def format_conversations(rows: DataFrame, conversation: str = "conv_id", order: str = "turn", role: str = "role",
                         text: str = "text", learned_roles: tuple[str, ...] = LEARNED_ROLES) -> DataFrame:
    """One row per conversation: ``segments`` and ``formatted``, which joins them.

    ``segments`` holds structs of ``text`` and ``learned``; a trainer tokenizes
    them in turn and takes the loss where ``learned`` is true: the texts of
    ``learned_roles``, without any control string.

    Turns are sorted by ``order``, a null one first, then by role and text.
    Repeated rows stay repeated. A null text or role counts as empty. Rows
    without a conversation id form one conversation. Other columns are left
    out, whatever their names. An empty table gives an empty result. A
    conversation is one text, so it has to fit into a row.
    """
    turn = F.struct(F.col(f"`{order}`").alias("turn"), F.coalesce(F.col(f"`{role}`"), F.lit("")).alias("role"),
                    F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    collected = rows.select(F.col(f"`{conversation}`").alias(conversation), turn.alias("_turn")).groupBy(
        conversation).agg(F.sort_array(F.collect_list("_turn")).alias("_turns"))
    blocks = collected.select(conversation, merged_blocks(F.col("_turns")).alias("_blocks"))
    pieces = blocks.select(conversation, segments_of(F.col("_blocks"), learned_roles).alias("segments"))
    return pieces.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s.getField("text")), ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of structs with ``role`` and ``text``."""
    blocks = F.filter(F.split(formatted, END), lambda block: block != "")

    def turns(block: Column) -> Column:
        halves = F.split(block, TEXT)
        role = unescaped(F.substr(F.get(halves, F.lit(0)), F.lit(len(BEGIN) + 1)))
        return F.transform(F.split(F.get(halves, F.lit(1)), PART),
                           lambda part: F.struct(role.alias("role"), unescaped(part).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations and describe what a reader of the result gets back.

    Per conversation: the number of turns and the SHA-256 of their roles and
    texts as parsed from the formatted text, length and SHA-256 of the
    unescaped text under the loss mask, and the length of the whole.
    """
    done = format_conversations(rows)
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s.getField("learned")),
                                       lambda s: unescaped(s.getField("text"))), "")
    read = done.select("conv_id", read_turns(F.col("formatted")).alias("_turns"), learned.alias("_learned"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))
    told = F.array_join(F.transform("_turns", lambda t: F.concat(
        t.getField("role"), F.lit("\n"), t.getField("text"), F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("_turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.char_length("_learned").cast("long").alias("loss_chars"), F.sha2("_learned", 256).alias("loss_sha256"),
        "formatted_chars")
