"""Chat training texts from every speaker's point of view.

For each participant of a conversation, the dialogue is written out with that
speaker as the assistant and all others as users with their names.  Only what
the assistant says then is to be learned.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.text import per_batch, saved

#: Roles that set the scene: they keep their role and don't speak for themselves.
SCENE = ("system",)
UNNAMED = "unnamed"
_END = "<|end|>\n"


def render(turns: list[tuple[str, str]], speaker: str) -> tuple[str, list[tuple[int, int]]]:
    """The dialogue as ``speaker`` has it, and the character spans to learn: what they say and its end mark."""
    out, spans, size = [], [], 0
    for role, text in turns:
        if role in SCENE:
            head = f"<|{role}|>\n"
        else:
            head = "<|assistant|>\n" if role == speaker else f"<|user name={role}|>\n"
        if role == speaker:
            spans.append((size + len(head), size + len(head) + len(text) + len(_END)))
        out.append(head + text + _END)
        size += len(out[-1])
    return "".join(out), spans


def _rendered(batch: pa.RecordBatch) -> dict[str, object]:
    out: dict[str, list] = {c: [] for c in ("conv_id", "part", "speaker", "n_turns", "text", "learned", "offset", "repeated")}
    for row in batch.to_pylist():
        turns = [(t["role"], t["text"]) for t in row["turns"]]
        scene = [(t["role"], t["text"]) for t in row["scene"] or () if t["place"] < row["offset"]]
        repeated = len(render(scene, "")[0])
        for speaker in row["speakers"]:
            text, spans = render(scene + turns, speaker)
            learned = [{"start": a, "end": b} for a, b in spans]
            values = (row["conv_id"], row["part"], speaker, len(turns), text, learned, row["offset"], repeated)
            for column, value in zip(out.values(), values, strict=True):
                column.append(value)
    return out


def _placed(rows: DataFrame) -> DataFrame:
    """Each turn with its ``place`` in the conversation and the characters ``ahead`` of it.

    Turns are sorted over all tasks and counted by block, so an endless conversation isn't left to one task.
    """
    order = ["turn", "role", "text"]
    rows = saved(rows.repartitionByRange("conv_id", *order).withColumn("block", F.spark_partition_id()))
    chars = F.length("text").cast("long")
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "block").agg(F.count("*").alias("n"), F.sum(chars).alias("chars"))
    blocks = blocks.select(
        F.col("conv_id").alias("of"), F.col("block").alias("of_block"),
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("n", "chars")],
    )
    inside = Window.partitionBy("conv_id", "block").orderBy(*order)
    place = F.col("n_before") + F.row_number().over(inside) - 1
    ahead = F.col("chars_before") + F.sum(chars).over(inside.rowsBetween(Window.unboundedPreceding, 0)) - chars
    joined = rows.join(blocks, F.expr("conv_id <=> of and block = of_block"))
    return joined.select("conv_id", *order, place.alias("place"), ahead.alias("ahead"))


def rotate_perspectives(conversations: DataFrame, part_turns: int = 256, part_chars: int = 1 << 20) -> DataFrame:
    """One row a conversation, speaker and part.

    ``conv_id``, ``part``, ``speaker``, ``n_turns``, ``text``, ``learned``
    (spans of characters), ``offset`` (turns of the conversation before this
    part) and ``repeated``.  All but endless conversations have one part; a new
    one begins after every ``part_turns`` turns and every ``part_chars``
    characters, and part numbers may have gaps.  A later part begins with the
    scene-setting turns before it, each text once, in ``repeated`` characters:
    without these, a speaker's parts in order are the whole dialogue.

    Equal rows count once.  Turns with the same number follow each other by
    role and text.  A null or blank role is ``unnamed``, a null text empty, a
    null turn number comes first.  A conversation of scene-setting turns alone
    has no speaker and gives no row.
    """
    role = F.coalesce(F.nullif(F.trim("role"), F.lit("")), F.lit(UNNAMED))
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(-1).cast("long"))
    rows = conversations.select("conv_id", turn.alias("turn"), role.alias("role"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    rows = saved(_placed(rows))
    part = (F.floor(F.col("place") / part_turns) + F.floor(F.col("ahead") / part_chars)).alias("part")
    turns = F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias("turns")
    parts = rows.groupBy("conv_id", part).agg(turns, F.min("place").alias("offset"))
    sets_scene = F.col("role").isin(*SCENE)
    speakers = rows.where(~sets_scene).groupBy(F.col("conv_id").alias("of")).agg(F.sort_array(F.collect_set("role")).alias("speakers"))
    scene = rows.where(sets_scene).groupBy("conv_id", "role", "text").agg(F.min("place").alias("place"))
    scene = scene.groupBy(F.col("conv_id").alias("scene_of")).agg(F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias("scene"))
    joined = parts.join(speakers, F.expr("conv_id <=> of")).join(scene, F.expr("conv_id <=> scene_of"), "left")
    joined = joined.select(F.col("conv_id").cast("long").alias("conv_id"), "part", "offset", "speakers", "scene", "turns")
    spans = "array<struct<start: int, end: int>>"
    schema = f"conv_id long, part long, speaker string, n_turns long, text string, learned {spans}, offset long, repeated long"
    return per_batch(joined, _rendered, schema)
