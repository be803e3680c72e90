"""Chat formatting: one training example for every assistant turn.

An example holds the conversation up to and including one assistant turn; only
that reply is trainable. Turns that no reply follows form a last example with
nothing to train on, so a conversation can always be read back whole.

A turn is written as ``<turn:ROLE>``, its text and ``</turn>``, each on lines
of their own. Backslashes and angle brackets in texts and roles are escaped
(``\\s``, ``\\l``, ``\\g``), so no text can pass for a marker, and unescaping
gives back the exact text.

Turns are ordered by turn, role and text, nulls first; repeated rows are
repeated turns. Null texts and roles count as empty, and a null conversation
id is a conversation of its own. Conversations are as long as one row can hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followgraph.llm.text import let, whole

ESCAPES = (("\\", "\\s"), ("<", "\\l"), (">", "\\g"))
END = "\n</turn>\n"


def escape(text: Column) -> Column:
    for plain, escaped in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in reversed(ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def _opening(role: Column) -> Column:
    return F.concat(F.lit("<turn:"), role, F.lit(">\n"))


def training_examples(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row for each reply, and one for turns after the last reply.

    ``n_turns`` turns make up ``text``. The trainable characters, counted from
    0, are the ``loss_length`` ones from ``loss_start`` on; ``trainable`` is
    false only for an example without a reply.
    """
    turn = F.struct("turn", whole("role").alias("role"), whole("text").alias("text"))
    gathered = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    shown = F.transform(
        "turns",
        lambda t: F.struct(
            t["role"].alias("role"),
            F.concat(_opening(escape(t["role"])), escape(t["text"]), F.lit(END)).alias("text"),
            F.length(escape(t["text"])).alias("length"),
        ),
    )
    shown = gathered.select("conv_id", shown.alias("turns"))
    ends = F.filter(
        F.sequence(F.lit(1), F.size("turns")),
        lambda n: (n == F.size("turns")) | (F.get("turns", n - 1)["role"] == trained_role),
    )
    examples = shown.select("conv_id", "turns", F.explode(ends).alias("n_turns"))
    reply = F.get("turns", F.col("n_turns") - 1)
    text = F.array_join(F.slice("turns", 1, F.col("n_turns"))["text"], "")
    trainable = reply["role"] == trained_role
    examples = examples.select(
        "conv_id", "n_turns", trainable.alias("trainable"), reply["length"].alias("length"), text.alias("text")
    )
    return examples.select(
        "conv_id",
        "n_turns",
        "text",
        "trainable",
        F.when(F.col("trainable"), F.length("text") - len(END) - F.col("length")).otherwise(0).alias("loss_start"),
        F.when(F.col("trainable"), F.col("length")).otherwise(0).alias("loss_length"),
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as an array of role and text."""
    blocks = F.split(text, r"\n</turn>\n")
    blocks = let(blocks, lambda b: F.slice(b, 1, F.size(b) - 1))

    def parse(block: Column) -> Column:
        role = F.substring_index(block, ">\n", 1)
        return F.struct(
            unescape(F.substr(role, F.lit(len("<turn:") + 1))).alias("role"),
            unescape(F.substr(block, F.length(role) + 3)).alias("text"),
        )

    return F.transform(blocks, parse)


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation say when read back.

    ``turns_sha256`` covers role and text of every turn, each followed by a line
    feed, ``loss_sha256`` all trainable text in order.
    """
    loss = F.substr("text", F.col("loss_start") + 1, F.col("loss_length"))
    last = F.max_by("text", "n_turns")
    turns = read_turns(F.col("last"))
    told = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        examples.withColumn("loss", unescape(loss))
        .groupBy("conv_id")
        .agg(
            last.alias("last"),
            F.sum(F.length("text").cast("long")).alias("formatted_chars"),
            F.sort_array(F.collect_list(F.struct("n_turns", "loss")))["loss"].alias("losses"),
        )
        .select("conv_id", turns.alias("turns"), F.array_join("losses", "").alias("loss"), "formatted_chars")
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(told, ""), 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
