"""Chat examples from every speaker's point of view.

For each participant of a dialogue, the dialogue is rendered with that speaker
as the assistant and everybody else as a named user, and a mask marks the
assistant's words, the ones to learn from. Instructions stay what they are in
every view. Everything here is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Roles that speak to the participants but aren't one.
INSTRUCTIONS = ("system",)
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
UNNAMED = "unknown"


def perspectives(turns: DataFrame, instructions: tuple[str, ...] = INSTRUCTIONS, span: int | None = None) -> DataFrame:
    """Dialogues rendered once per participant.

    ``turns`` has conv_id, turn, role (the speaker) and text. Returns conv_id,
    speaker, part, text, and mask: start and end (exclusive) of the speaker's
    words in text, their end marks included. A dialogue is one row, with part 0,
    however long it is; with a ``span``, every so many turn numbers start a new
    part, which doesn't repeat what came before. Turns are ordered by number, then role and text; a turn
    without a number comes first. Repeated rows are rendered once, a null role
    is a speaker called ``unknown``, a null text is empty, and rows without a
    conv_id belong to no dialogue. A dialogue of instructions only has no
    participant and so no row.
    """
    turns = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit(UNNAMED)).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).distinct()
    speakers = turns.where(~F.col("role").isin(*instructions)).select("conv_id", F.col("role").alias("speaker")).distinct()
    name = F.when(F.col("role") == F.col("speaker"), "assistant").when(
        F.col("role").isin(*instructions), F.col("role")
    ).otherwise(F.concat(F.lit("user name="), "role"))
    part = F.lit(0) if span is None else F.coalesce(F.floor(F.col("turn") / span), F.lit(0)).cast("int")
    message = F.concat(F.lit(OPEN), name, F.lit("\n"), "text", F.lit(CLOSE))
    row = ["conv_id", "speaker", "part"]
    so_far = Window.partitionBy(*row).orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = turns.join(speakers, "conv_id").withColumns({"part": part, "message": message}).withColumn(
        "end", F.sum(F.length("message")).over(so_far).cast("int")
    )
    words = F.struct((F.col("end") - F.length("text") - len(CLOSE)).alias("start"), "end")
    return placed.groupBy(*row).agg(
        F.array_sort(F.collect_list(F.struct("end", "message"))).alias("messages"),
        F.array_sort(F.collect_list(F.when(F.col("role") == F.col("speaker"), words))).alias("mask"),
    ).select(*row, F.array_join("messages.message", "").alias("text"), "mask")
