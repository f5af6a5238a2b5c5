"""Mixing sources to target weights with a low-discrepancy schedule.

A mix is a sequence of slots, each filled with one block of up to ``BLOCK`` words of
one source.

1. Van der Corput points (0, 1/2, 1/4, 3/4, 1/8, ...) are mapped through the sources'
   cumulative weights: point number ``i`` gives slot ``i`` to the source in whose
   interval it falls. Such points fill every interval evenly, so any part of the mix
   holds every source in close to its share; random draws only reach that on average.
   There are as many points as the corpus needs: each source gets at least as many as
   it has blocks to place, and leaves out evenly what is too many.
2. The slots of a source are ranked in their order, in two steps: totals of slot
   ranges, then ranks within a range.
3. The slot of rank ``n`` is joined with block ``n`` of the source's shuffled word
   stream, which starts again from the first block when it has been read once. The last
   block is cut so that the target is reached to the word.

Only ids and sizes move between machines, never texts. A source's stream is laid out
in two steps as well, so no task needs a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mosaico.llm.text import cut_lineage, single_spaced

BLOCK = 100
RANGE_BITS = 12
SLOT_RANGE = 1 << 16


@dataclass(frozen=True)
class Mix:
    """``documents``: one row per input row with ``id``, ``source``, ``size``,
    ``source_size``, ``target``, and its ``stream`` and ``start`` in it;
    ``schedule``: one row per piece of a document in a slot, with ``place``,
    ``stream``, ``start``, ``id``, ``first_word`` and ``n_words``. Slots follow
    each other by ``place`` (from 0 to 1), then ``stream``."""

    documents: DataFrame
    schedule: DataFrame


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    words = single_spaced(text)
    letters = F.replace(words, F.lit(" "), F.lit(""))
    return F.coalesce(F.octet_length(words) - F.octet_length(letters), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float,
                   max_passes: int) -> DataFrame:
    """Add ``target`` to one row per ``stream``, ``source`` and ``source_size``.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``share`` times all words. A source stops at ``max_passes`` times its size,
    and what it leaves is shared by weight among the rest. In order of size per
    weight that has a closed form: the level that words per weight reach is the
    largest one found after taking out the sources before each.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    d = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
    d = d.withColumn("cap", F.lit(float(max_passes)) * F.col("source_size"))
    before = (Window.orderBy(F.col("cap") / F.col("weight"), "stream")
              .rowsBetween(Window.unboundedPreceding, -1))
    left = (F.lit(float(share)) * F.sum("source_size").over(everything)
            - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
    weight_left = (F.sum("weight").over(everything)
                   - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    d = d.withColumn("level", left / weight_left)
    return d.withColumn("target", F.least(
        "cap", F.max("level").over(everything) * F.col("weight"))).drop("weight", "cap", "level")


def place_slots(targets: DataFrame, slot_range: int = SLOT_RANGE) -> DataFrame:
    """The schedule of a mix: ``place`` (from 0 to 1) of every ``slot`` (from 0) of every
    ``stream``. ``targets`` has one row per stream with its number of ``slots``."""
    total = targets.agg(F.sum("slots")).first()[0] or 0
    bits = max(1, (total - 1).bit_length())
    # A stream's interval holds ``points`` of the 2 ** bits points, from ``first`` on.
    spread = 2 ** bits / max(total, 1)
    points = F.greatest(F.col("slots"), F.floor(F.col("slots") * (spread * (1 - 1e-9)))).cast("bigint")
    earlier = Window.orderBy("stream").rowsBetween(Window.unboundedPreceding, -1)
    intervals = (targets.where(F.col("slots") > 0).select("stream", "slots", points.alias("points"))
                 .withColumn("first", F.coalesce(F.sum("points").over(earlier), F.lit(0))))
    chunk = F.explode(F.sequence(F.lit(0), F.expr(f"(points - 1) div {slot_range}")))
    last = F.least((F.col("chunk") + 1) * slot_range, F.col("points")) - 1
    drawn = (intervals.withColumn("chunk", chunk).repartition("stream", "chunk")
             .withColumn("point", F.explode(F.sequence(F.col("chunk") * slot_range, last)))
             .withColumn("point", F.col("first") + F.col("point")))
    # Where a point comes in the sequence is its binary fraction read backwards.
    turn = F.conv(F.reverse(F.lpad(F.bin("point"), bits, "0")), 2, 10).cast("bigint")
    drawn = drawn.select("stream", "slots", "points", turn.alias("turn")).withColumn(
        "range", F.expr(f"turn div {slot_range}"))

    before = Window.partitionBy("stream").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (drawn.groupBy("stream", "range").agg(F.count("*").alias("n"))
              .select("stream", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    inside = F.row_number().over(Window.partitionBy("stream", "range").orderBy("turn"))
    # Spark takes what is unfolded from a few rows for small and would broadcast it,
    # but slots grow with the corpus. So both joins on them are asked to shuffle.
    ranked = (drawn.withColumn("inside", inside).join(ranges.hint("merge"), ["stream", "range"])
              .withColumn("rank", F.col("before") + F.col("inside") - 1))
    share = lambda rank: F.expr(f"(cast({rank} as decimal(18,0)) * cast(slots as decimal(18,0))) div points")
    return (ranked.withColumn("slot", share("rank")).where(F.col("slot") < share("rank + 1"))
            .select("stream", "slot", (F.col("turn") / 2 ** bits).alias("place")))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", weights: Sequence[float] = (3, 1, 2),
                share: float = 1.5, max_passes: int = 2, block: int = BLOCK) -> Mix:
    """Plan a mix of ``docs`` in which every source meets its target.

    Null texts and texts without words have size 0 and are never taken; a null
    source is a source of its own; rows that repeat an id each have a place of
    their own; other columns are not read. Reruns give the same mix. An empty
    table gives an empty mix.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.concat(F.lit("="), source_col), F.lit("")).alias("stream"),
        word_count(F.col(text_col)).alias("size"))
    rows = rows.withColumn("place", F.xxhash64("id", "size"))
    rows = cut_lineage(rows.withColumn(
        "range", F.shiftrightunsigned("place", 64 - RANGE_BITS)))

    ranges = rows.groupBy("stream", "source", "range").agg(F.sum("size").alias("range_size"))
    sizes = ranges.groupBy("stream", "source").agg(F.sum("range_size").alias("source_size"))
    # ``wanted`` words of the repeated stream fill ``slots`` slots, ``blocks`` in a whole pass.
    slots = F.expr(f"wanted div source_size * blocks + (wanted % source_size + {block - 1}) div {block}")
    targets = cut_lineage(
        source_targets(sizes, weights, share, max_passes)
        .withColumn("wanted", F.greatest(F.round("target"), F.lit(1.0)).cast("bigint"))
        .withColumn("blocks", F.expr(f"(source_size + {block - 1}) div {block}"))
        .withColumn("slots", F.when((F.col("source_size") > 0) & (F.col("target") > 0), slots).otherwise(0)))

    earlier = (Window.partitionBy("stream").orderBy("range")
               .rowsBetween(Window.unboundedPreceding, -1))
    ranges = (ranges.drop("source")
              .withColumn("range_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
              .join(targets.drop("source"), "stream"))
    inside = (Window.partitionBy("stream", "range").orderBy("place", "id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    documents = cut_lineage(
        rows.join(ranges, ["stream", "range"])
        .withColumn("start", F.col("range_start") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .select("id", "source", "size", "source_size", "target", "stream", "start", "wanted", "blocks"))

    pieces = (documents.where((F.col("size") > 0) & (F.col("target") > 0))
              .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(max_passes - 1))))
              .withColumn("end", F.least(F.col("start") + F.col("size"),
                                         F.col("wanted") - F.col("pass") * F.col("source_size")))
              .where(F.col("end") > F.col("start"))
              .withColumn("block", F.explode(F.sequence(F.expr(f"start div {block}"),
                                                        F.expr(f"(end - 1) div {block}"))))
              .withColumn("from", F.greatest(F.col("start"), F.col("block") * block))
              .withColumn("to", F.least(F.col("end"), (F.col("block") + 1) * block))
              .withColumn("slot", F.col("pass") * F.col("blocks") + F.col("block")))
    schedule = pieces.join(place_slots(targets).hint("merge"), ["stream", "slot"]).select(
        "place", "stream", "start", "id", (F.col("from") - F.col("start")).alias("first_word"),
        (F.col("to") - F.col("from")).alias("n_words"))
    return Mix(documents.drop("wanted", "blocks"), schedule)


def words_taken(mix: Mix) -> DataFrame:
    """``mix.documents`` with ``taken``, the words the mix takes of each row,
    repeats counted."""
    used = (mix.schedule.groupBy("stream", "start").agg(F.sum("n_words").alias("taken"))
            .withColumn("has_words", F.lit(True)))
    return (mix.documents.withColumn("has_words", F.col("size") > 0)
            .join(used, ["stream", "start", "has_words"], "left")
            .withColumn("taken", F.coalesce("taken", F.lit(0)))
            .select("id", "source", "size", "source_size", "target", "taken"))
