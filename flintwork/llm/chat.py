"""Chat formatting from every participant's point of view.

A dialogue of several speakers is rendered once for each of them: that speaker is the
assistant, the others are users with their names, and the mask marks what the assistant says,
which is what a model learns. Everything here is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flintwork.operators.ordering import with_positions
from flintwork.session import read_table

START, END = "<|im_start|>", "<|im_end|>"
# Turns in one row of the result; a longer dialogue goes on in further parts.
PART_TURNS = 256


def _plain(value: Column) -> Column:
    """Text that cannot be taken for a marker: a space breaks the markers in it."""
    return F.regexp_replace(value, r"<\|(im_start|im_end)\|>", "<| $1 |>")


def _segment(turn: Column, speaker: Column) -> Column:
    """Header and body of one turn as ``speaker`` sees it, and whether the speaker learns it."""
    own = turn["speaker"] == speaker
    header = (F.when(own, F.lit("assistant")).when(turn["speaker"] == "system", F.lit("system"))
              .otherwise(F.concat(F.lit("user name="), _plain(turn["speaker"]))))
    return F.struct(F.concat(F.lit(START), header, F.lit("\n")).alias("header"),
                    F.concat(_plain(turn["text"]), F.lit(END)).alias("body"), own.alias("own"))


def rotate_perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Render each conversation once per participant.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (the speaker's name) and ``text``. Returns
    ``conv_id``, ``participant``, ``part``, ``n_turns``, ``text`` and ``mask``: the character ranges
    (``start`` up to ``stop``) that the participant says, end marker included. The parts of a
    dialogue, in order, make up its whole text; ranges count within a part.

    ``system`` turns are context, so ``system`` is no participant, and a conversation without another
    speaker has no row. Turns are ordered by ``turn``, then speaker and text; repeated turns stay. A
    null speaker is called ``unknown``, a null text is empty, a null ``turn`` comes first, and turns
    without ``conv_id`` form one conversation. Other columns are ignored.
    """
    clean = turns.select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("speaker"),
                         F.coalesce("text", F.lit("")).alias("text"))
    placed = with_positions(clean, ["conv_id", "turn", "speaker", "text"])
    # Both tables have a row per conversation or speaker; no task holds a whole long dialogue.
    firsts = placed.groupBy(F.col("conv_id").alias("first_conv")).agg(F.min("pos").alias("first"))
    parts = (placed.join(firsts, F.col("conv_id").eqNullSafe(F.col("first_conv")))
             .withColumn("part", F.floor((F.col("pos") - F.col("first")) / part_turns).cast("int"))
             .groupBy("conv_id", "part")
             .agg(F.array_sort(F.collect_list(F.struct("pos", "speaker", "text"))).alias("turns")))
    participants = (clean.filter("speaker != 'system'")
                    .select(F.col("conv_id").alias("of_conv"), F.col("speaker").alias("participant")).distinct())
    segments = (parts.join(participants, F.col("conv_id").eqNullSafe(F.col("of_conv")))
                .select("conv_id", "participant", "part",
                        F.transform("turns", lambda t: _segment(t, F.col("participant"))).alias("segments")))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,stop:int>>").alias("mask"))

    def add(done: Column, segment: Column) -> Column:
        start = done["at"] + F.length(segment["header"])
        stop = start + F.length(segment["body"])
        said = F.array(F.struct(start.alias("start"), stop.alias("stop")))
        return F.struct((stop + 1).alias("at"),
                        F.when(segment["own"], F.concat(done["mask"], said)).otherwise(done["mask"]).alias("mask"))

    return segments.select(
        "conv_id", "participant", "part", F.size("segments").alias("n_turns"),
        F.array_join(F.transform("segments", lambda s: F.concat(s["header"], s["body"], F.lit("\n"))), "").alias("text"),
        F.aggregate("segments", begin, add, lambda done: done["mask"]).alias("mask"))


def conversations_by_participant(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations as chat text for each of their participants."""
    return rotate_perspectives(read_table(spark, folder, "conversations"))
