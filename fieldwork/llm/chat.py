"""Formatting conversations for training by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are its context and only its own
text is trained on. The template writes a turn as ``<turn role="...">``, the text and ``</turn>`` on lines
of their own; ``&`` and ``<`` inside texts are escaped, so no text can imitate a turn and every text can
be read back exactly.

``formatted_turns`` gives the pieces of each conversation, ``prefix_examples`` says which of them each example
consists of, and ``example_texts`` writes the examples out, each with its whole context. Turns that no reply
follows are in no example; ``later_turns`` has them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = '<turn role="', "\n</turn>\n"
_HEADER_END = '">\n'


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def _role(role: Column) -> Column:
    return F.replace(escape(role), F.lit('"'), F.lit("&quot;"))


def formatted_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, position, role, piece, text_start, text_chars, start``: each turn as the template writes it.

    Turns are numbered from 1 in the order of ``turn``, then role and text; repeated rows are turns of
    their own. ``text_start`` (from 1) and ``text_chars`` say where the escaped text lies in ``piece``, and
    ``start`` how many characters of the conversation come before the piece. Null roles and texts count as
    empty; other columns are ignored.
    """
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                                 F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    head = F.concat(F.lit(OPEN), _role(F.col("role")), F.lit(_HEADER_END))
    text = escape(F.col("text"))
    numbered = turns.select(
        "conv_id", F.row_number().over(order).alias("position"), "role",
        F.concat(head, text, F.lit(CLOSE)).alias("piece"), (F.length(head) + 1).alias("text_start"),
        F.length(text).alias("text_chars"))
    before = Window.partitionBy("conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    return numbered.withColumn("start", F.coalesce(F.sum(F.length("piece").cast("long")).over(before), F.lit(0)))


def prefix_examples(turns: DataFrame, target_role: str = "assistant") -> DataFrame:
    """``conv_id, position, context_turns, context_chars, loss_start, loss_chars``: one row per target turn.

    The context is the first ``context_turns`` pieces of the conversation. The loss mask covers
    ``loss_chars`` characters from ``loss_start`` (from 1) of the piece at ``position``, and nothing else.
    """
    return turns.where(F.col("role") == target_role).select(
        "conv_id", "position", (F.col("position") - 1).alias("context_turns"),
        F.col("start").alias("context_chars"), F.col("text_start").alias("loss_start"),
        F.col("text_chars").alias("loss_chars"))


def _read(turn: Column) -> tuple[Column, Column]:
    """Role and text of a turn without its closing line."""
    head_chars = F.locate(_HEADER_END, turn)
    role = F.substring(turn, F.lit(len(OPEN) + 1), head_chars - len(OPEN) - 1)
    text = F.substring(turn, head_chars + len(_HEADER_END), F.length(turn))
    return unescape(F.replace(role, F.lit("&quot;"), F.lit('"'))), unescape(text)


def read_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, position, role, text`` read back from the pieces alone."""
    role, text = _read(F.substring("piece", F.lit(1), F.length("piece") - len(CLOSE)))
    return turns.select("conv_id", "position", role.alias("role"), text.alias("text"))


def masked_texts(turns: DataFrame, examples: DataFrame) -> DataFrame:
    """``conv_id, position, text``: what lies under the loss mask of each example, unescaped."""
    return examples.join(turns.select("conv_id", "position", "piece"), ["conv_id", "position"]).select(
        "conv_id", "position", unescape(F.substring("piece", F.col("loss_start"), F.col("loss_chars"))).alias("text"))


def _with_examples(turns: DataFrame, examples: DataFrame) -> DataFrame:
    """The pieces, those that are an example's target with its loss mask, and the ``last`` target of each conversation."""
    targets = examples.select(F.col("conv_id").alias("_conv"), F.col("position").alias("_at"), "loss_start", "loss_chars")
    return (turns.select("conv_id", "position", "piece")
            .join(targets, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("position") == F.col("_at")), "left")
            .withColumn("last", F.max("_at").over(Window.partitionBy("conv_id"))))


def example_texts(turns: DataFrame, examples: DataFrame) -> DataFrame:
    """``conv_id, position, context, target, loss_start, loss_chars, is_last``: examples written out in full.

    The loss mask counts from the start of ``target``; ``is_last`` marks the longest example of a conversation. The
    total size grows with the square of a conversation's length, so a trainer of short contexts passes only the
    examples whose ``context_chars`` it can use.
    """
    before = Window.partitionBy("conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    return (_with_examples(turns, examples).withColumn("earlier", F.collect_list("piece").over(before))
            .where(F.col("_at").isNotNull())
            .select("conv_id", "position", F.array_join("earlier", "").alias("context"), F.col("piece").alias("target"),
                    "loss_start", "loss_chars", (F.col("position") == F.col("last")).alias("is_last")))


def later_turns(turns: DataFrame, examples: DataFrame) -> DataFrame:
    """``conv_id, position, piece``: the turns after the last example of their conversation, or all if it has none."""
    return _with_examples(turns, examples).where(F.col("position") > F.coalesce("last", F.lit(0))).select(
        "conv_id", "position", "piece")


def conversation_digests(written: DataFrame, later: DataFrame) -> DataFrame:
    """Per conversation, what its written examples, their loss masks and its later turns hold, for checking a data set:
    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.

    Turns are read from the longest example and those after it; ``formatted_chars`` counts all examples in full.
    """
    example = F.concat("context", "target")
    parts = written.select(
        "conv_id", "position", F.length(example).cast("long").alias("chars"),
        F.when(F.col("is_last"), example).otherwise("").alias("text"),
        unescape(F.substring("target", F.col("loss_start"), F.col("loss_chars"))).alias("loss"),
    ).unionByName(later.select("conv_id", "position", F.length("piece").cast("long").alias("chars"),
                               F.col("piece").alias("text"), F.lit("").alias("loss")))
    grouped = parts.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("position", "text", "loss"))).alias("parts"),
        F.sum("chars").alias("formatted_chars"))
    closed = F.split(F.array_join(F.transform("parts", lambda p: p["text"]), ""), CLOSE)
    read = grouped.select("conv_id", F.slice(closed, 1, F.size(closed) - 1).alias("turns"),
                          F.array_join(F.transform("parts", lambda p: p["loss"]), "").alias("losses"), "formatted_chars")
    lines = F.array_join(F.transform("turns", lambda t: F.concat_ws("\n", *_read(t), F.lit(""))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
                       F.length("losses").cast("long").alias("loss_chars"),
                       F.sha2(F.col("losses").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
