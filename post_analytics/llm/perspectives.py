"""Training dialogues seen from every participant's side.

A dialogue of several speakers is rendered once for each of them: that speaker
is the assistant whose turns are learned, the others are users called by name.
The result stays one row for each turn and perspective, so the longest dialogue
is written by many tasks; in order of ``turn`` the rows of one perspective are
its whole text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def escaped(said: Column) -> Column:
    """Text in which nothing reads as a turn mark: ``<|`` becomes ``<\\|``, and what looks escaped gets one more backslash."""
    return F.regexp_replace(said, r"<(\\*)\|", r"<$1\\|")


def render_perspectives(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
    system: str = "system",
) -> DataFrame:
    """Render every dialogue for every participant.

    Returns ``conv_id``, ``perspective`` (the participant who is the assistant),
    ``turn``, ``role`` (``system``, ``user`` or ``assistant``), ``name`` (of a user),
    ``rendered``, and the mask ``learn_from``, ``learn_to``: the code points of
    ``rendered`` to learn, end exclusive; both are 0 in turns of others. An assistant learns
    to end its turn, so the end mark counts.

    ``system`` turns speak to everyone and are no participant's, so a dialogue with
    no other turns gives no row. A missing speaker is called ``unknown``, a missing text is empty,
    turns without a conversation form one together, and repeated turns are rendered as often as they occur.
    Turns with one number follow in order of ``rendered``. Turn marks within texts and names are escaped.
    """
    said = turns.select(
        F.col(conversation).alias("conv_id"),
        F.col(turn).alias("turn"),
        F.coalesce(F.col(speaker), F.lit("unknown")).alias("speaker"),
        escaped(F.coalesce(F.col(text), F.lit(""))).alias("text"),
    )
    participants = (
        said.filter(F.col("speaker") != system)
        .select(F.col("conv_id").alias("of_conv"), F.col("speaker").alias("perspective"))
        .distinct()
    )
    seen = said.join(participants, F.col("conv_id").eqNullSafe(F.col("of_conv")))
    role = (
        F.when(F.col("speaker") == system, "system")
        .when(F.col("speaker") == F.col("perspective"), "assistant")
        .otherwise("user")
    )
    named = seen.withColumn("role", role).withColumn("name", F.when(F.col("role") == "user", F.col("speaker")))
    shown = F.regexp_replace(escaped(F.col("name")), r"[|>\s]", "_")  # a name cannot end its mark
    head = F.concat(F.lit("<|"), "role", F.coalesce(F.concat(F.lit(" name="), shown), F.lit("")), F.lit("|>\n"))
    rendered = named.withColumn("head", head).withColumn("rendered", F.concat("head", "text", F.lit("<|end|>\n")))
    own = F.col("role") == "assistant"
    return rendered.select(
        "conv_id",
        "perspective",
        "turn",
        "role",
        "name",
        "rendered",
        F.when(own, F.length("head")).otherwise(0).alias("learn_from"),
        F.when(own, F.length("rendered") - 1).otherwise(0).alias("learn_to"),
    )
