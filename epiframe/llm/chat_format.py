"""Format conversations as training examples, one per assistant turn.

An example is the text of all turns up to and including one assistant turn.
Only that turn's reply counts for the loss.  Turns are written as::

    <|role|>
    text<|end|>

Control strings inside roles and texts, of this and of other common
templates, are escaped, so that no text can pass for markup; ``unescaped`` restores them exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.sources.tables import read_table

END = "<|end|>\n"
#: What escapes an ampersand, an angle bracket and a square bracket.
ESCAPES = {"<": "&lt;", "[": "&#91;", "&": "&amp;"}


def escaped(text: Column) -> Column:
    """Text without control strings: ``<|``, ``<s>``, ``</s>``, ``<<SYS>>``, ``<</SYS>>``, ``[INST]`` and ``[/INST]``."""
    text = F.regexp_replace(text, r"&(?=amp;|lt;|#91;)", ESCAPES["&"])
    text = F.regexp_replace(text, r"<(?=\||/?s>|</?SYS>>)", ESCAPES["<"])
    return F.regexp_replace(text, r"\[(?=/?INST\])", ESCAPES["["])


def unescaped(text: Column) -> Column:
    """The inverse of ``escaped``."""
    for plain, code in ESCAPES.items():
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def training_examples(conversations: DataFrame) -> DataFrame:
    """One row per assistant turn: ``conv_id``, ``turn_count``, ``formatted``, ``loss_start``, ``loss_end``.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; null roles and texts
    count as empty, turns are in order of ``turn`` (null first), then role and text.
    ``turn_count`` is the number of turns in the example, the loss bounds are code-point offsets into
    ``formatted``.  A conversation that does not end with an assistant turn has one more row
    with all its turns and null bounds, so that nothing is lost.  An example holds its whole context,
    so a conversation must fit into a task's memory.
    """
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    written = F.transform("turns", lambda t: F.concat(F.lit("<|"), escaped(t["role"]), F.lit("|>\n"), escaped(t["text"]), F.lit(END)))
    # The last turn always ends an example, whoever speaks.
    ends = F.filter(
        F.transform("turns", lambda t, i: F.struct((i + 1).alias("n"), (t["role"] == "assistant").alias("reply"), F.length(escaped(t["text"])).alias("chars"))),
        lambda e: e["reply"] | (e["n"] == F.size("turns")),
    )
    examples = whole.select("conv_id", written.alias("written"), F.explode(ends).alias("end"))
    formatted = F.array_join(F.slice("written", F.lit(1), F.col("end.n")), "")
    loss_end = F.when(F.col("end.reply"), F.length("formatted") - len(END))
    return (
        examples.withColumn("formatted", formatted)
        .withColumn("loss_end", loss_end)
        .select("conv_id", F.col("end.n").alias("turn_count"), "formatted", (F.col("loss_end") - F.col("end.chars")).alias("loss_start"), "loss_end")
    )


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, read from its examples alone: turns and trained text, restored, as counts and digests."""
    reply = F.substring(F.col("formatted"), F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    whole = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "turn_count").alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("loss_end").isNotNull(), F.struct("turn_count", reply.alias("reply"))))).alias("replies"),
        F.sum(F.length("formatted")).cast("long").alias("formatted_chars"),
    )
    turns = F.slice(F.split("formatted", r"<\|end\|>\n"), 1, F.size(F.split("formatted", r"<\|end\|>\n")) - 1)
    plain = F.transform(turns, lambda t: unescaped(F.concat(F.regexp_replace(t, r"^<\|([^|]*(?:\|(?!>)[^|]*)*)\|>\n", "$1\n"), F.lit("\n"))))
    trained = F.array_join(F.transform("replies", lambda r: unescaped(r["reply"])), "")
    return whole.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(plain, ""), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def formatted_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of all conversations as the formatted examples hold them."""
    return conversation_digests(training_examples(read_table(spark, tables_dir, "conversations")))
