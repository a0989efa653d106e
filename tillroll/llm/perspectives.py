"""Multi-party dialogues rendered from every participant's perspective."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import join_groups
from tillroll.sources.tables import load


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """Render each dialogue once per participant, with that speaker as the assistant and the others as named users.

    ``turns`` has conv_id, turn, role (the speaker) and text.  One row per perspective and turn; the rows of one
    ``conv_id`` and ``perspective`` in order of ``turn`` are the dialogue.  ``rendered`` is the turn with its header,
    and ``mask_start`` to ``mask_end`` the characters in it to train on: the assistant's words, else an empty span.
    System turns belong to no participant and open as system in every perspective.  A NULL speaker is called
    "unknown", NULL text is empty, repeated rows stay.  A dialogue with system turns only has no perspective.
    """
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("speaker"), F.coalesce("text", F.lit("")).alias("text")
    ).where("conv_id IS NOT NULL")
    speakers = rows.where("speaker <> 'system'").select("conv_id", F.col("speaker").alias("perspective")).distinct()
    role = (
        F.when(F.col("speaker") == "system", "system")
        .when(F.col("speaker") == F.col("perspective"), "assistant")
        .otherwise("user")
    )
    views = join_groups(rows, speakers, ["conv_id"], F.struct("turn", "text"), "inner").withColumn("role", role)
    header = F.concat(
        F.lit("<|"), "role", F.when(F.col("role") == "user", F.concat(F.lit(" name="), "speaker")).otherwise(""), F.lit("|>\n")
    )
    start = F.length(header)
    return views.select(
        "conv_id",
        "perspective",
        "turn",
        "role",
        F.when(F.col("role") == "user", F.col("speaker")).alias("name"),
        F.concat(header, "text", F.lit("\n")).alias("rendered"),
        start.alias("mask_start"),
        F.when(F.col("role") == "assistant", start + F.length("text") + 1).otherwise(start).alias("mask_end"),
    )


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every perspective of all conversations of ``folder``."""
    return rotate_perspectives(load(spark, folder, "conversations"))
