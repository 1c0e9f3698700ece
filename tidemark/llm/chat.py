r"""Chat formatting: conversations as training windows with a loss mask, in DataFrame operations only.

A turn is written as `<|role|>`, a line feed, its text, `<|end|>` and a line feed. Inside texts
and roles `\` becomes `\0` and `<` becomes `\1` (in roles also `|` becomes `\2`), so no text can
contain a marker, and reading reverses it.

Long conversations are cut between turns. The prefix sums of turn sizes, in words, choose the
cuts. Each window opens with the system turn and up to two short turns from before the cut.
Repeated turns carry no loss, so every assistant text is learnt once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import read_table
from tidemark.llm.mixing import text_size

SPAN_WORDS = 1024
HISTORY_TURNS = 2
HISTORY_WORDS = 128
END = "<|end|>\n"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\0")), F.lit("<"), F.lit("\\1"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\1"), F.lit("<")), F.lit("\\0"), F.lit("\\"))


def format_conversations(turns: DataFrame, span_words: int = SPAN_WORDS, history_turns: int = HISTORY_TURNS) -> DataFrame:
    """Windows of every conversation in `turns(conv_id, turn, role, text)`.

    Returns conv_id, window (from 1), text, repeated_turns (how many turns at its start were in
    an earlier window) and loss (start and length, in characters, of each text to learn). Turns
    are in order of turn, null last, then of role and text. A null role or text is empty. A window
    has at most `span_words` new words beyond its first new turn.
    """
    own = turns.select(
        "conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    whole = Window.partitionBy("conv_id")
    system = (F.col("place") == 1) & (F.col("role") == "system")
    role = F.replace(escape(F.col("role")), F.lit("|"), F.lit("\\2"))
    placed = (
        own.withColumn("words", F.greatest(text_size(), F.lit(1)))
        .withColumn("place", F.row_number().over(order))
        .withColumn("system", system)
        .withColumn("span", F.floor((F.sum(F.when(~F.col("system"), F.col("words")).otherwise(0)).over(order) - 1) / span_words))
        .withColumn("cut", (F.col("span") != F.lag("span").over(order)) & ~F.lag("system").over(order))
        .withColumn("window", 1 + F.count_if(F.col("cut")).over(order))
        .withColumn("windows", F.max("window").over(whole))
        .withColumn("later", F.coalesce(F.lead("window", history_turns).over(order), "windows"))
    )
    remembered = (F.col("later") > F.col("window")) & (F.col("words") <= HISTORY_WORDS)
    last = F.when(F.col("system"), F.col("windows")).when(remembered, F.col("window") + 1).otherwise(F.col("window"))
    shown = (
        placed.withColumn("shown", F.explode(F.sequence("window", last)))
        .withColumn("new", F.col("shown") == F.col("window"))
        .withColumn("head", F.concat(F.lit("<|"), role, F.lit("|>\n")))
        .withColumn("body", escape(F.col("text")))
        .withColumn("segment", F.concat("head", "body", F.lit(END)))
    )
    inside = Window.partitionBy("conv_id", "shown").orderBy("place")
    begin = F.sum(F.length("segment")).over(inside) - F.length("segment") + F.length("head")
    target = F.when(F.col("new") & (F.col("role") == "assistant"), F.struct(F.col("begin").alias("start"), F.length("body").alias("length")))
    parts = F.array_sort("parts")
    return (
        shown.withColumn("begin", begin)
        .groupBy("conv_id", F.col("shown").alias("window"))
        .agg(
            F.collect_list(F.struct("place", "segment")).alias("parts"),
            F.count_if(~F.col("new")).alias("repeated_turns"),
            F.array_sort(F.collect_list(target)).alias("loss"),
        )
        .select("conv_id", "window", F.array_join(F.transform(parts, lambda p: p["segment"]), "").alias("text"), "repeated_turns", "loss")
    )


def _read_turn(segment: Column) -> Column:
    """role, line feed, text, line feed."""
    at = F.instr(segment, F.lit("|>\n"))
    role = unescape(F.replace(F.substr(segment, F.lit(3), at - 3), F.lit("\\2"), F.lit("|")))
    return F.concat(role, F.lit("\n"), unescape(F.substr(segment, at + 3)), F.lit("\n"))


def read_conversations(windows: DataFrame) -> DataFrame:
    """What the windows hold, each turn once: conv_id, n_turns, turns, loss_text and formatted_chars.

    A conversation comes back as one string, so it must fit in memory like any text.
    """
    segments = F.split("text", r"<\|end\|>\n")
    fresh = F.slice(segments, F.col("repeated_turns").cast("int") + 1, (F.size(segments) - 1 - F.col("repeated_turns")).cast("int"))
    learnt = F.transform("loss", lambda s: F.substr(F.col("text"), (s["start"] + 1).cast("int"), s["length"]))
    read = windows.select(
        "conv_id", "window", F.size(fresh).alias("n"),
        F.array_join(F.transform(fresh, _read_turn), "").alias("turns"),
        unescape(F.array_join(learnt, "")).alias("loss_text"),
        F.length("text").alias("chars"),
    )

    def joined(name: str) -> Column:
        return F.array_join(F.transform("parts", lambda p: p[name]), "").alias(name)

    return (
        read.groupBy("conv_id")
        .agg(
            F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
            F.array_sort(F.collect_list(F.struct("window", "turns", "loss_text"))).alias("parts"),
        )
        .select("conv_id", "n_turns", joined("turns"), joined("loss_text"), "formatted_chars")
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what reading the windows gives back."""
    return read_conversations(format_conversations(turns)).select(
        "conv_id",
        "n_turns",
        F.sha2("turns", 256).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def formatted_conversations(spark: SparkSession, root: str) -> DataFrame:
    """The training windows of all conversations."""
    return format_conversations(read_table(spark, root, "conversations"))
