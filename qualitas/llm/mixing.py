"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in seeded random order, repeated up to ``max_repeats``
times. A copy's virtual finish time is the source's cumulative words up to and including it,
divided by the source's target. Copies are served in order of virtual time. The targets add up to the
budget of words, so it is spent at time 1. The copy under way then is finished if over half of it lies
before, so a source misses its target by half a document at most, unless its documents run out.

A running sum over a whole source would be one task. Here documents fall into hash ranges; range
totals are summed first, then each range runs on its own from its offset. A document longer than
its source's whole target can't be served and leaves the queue. NULL is a source of its own. NULL
text has size 0. Equal rows are copies with their own places in the queue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qualitas.llm.text import packed, unpacked, whole_text, word_count
from qualitas.session import shared_dir

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
#: Hash ranges of a source are two to this power.
RANGE_BITS = 12


def _queued(rows: DataFrame, doc_id: Column, source: Column, text: Column, seed: int) -> DataFrame:
    """Append source, size and the seeded random place in the source's queue."""
    # A text key that keeps code-point order and puts NULL last.
    key = F.coalesce(F.concat(F.lit("0"), source), F.lit("1"))
    rows = rows.withColumns({"source_": key, "size_": word_count(text), "place_": F.xxhash64(F.lit(seed), doc_id), "tie_": F.xxhash64(text)})
    return rows.withColumn("range_", F.shiftright("place_", 64 - RANGE_BITS))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words per source, from rows of (source_, size_).

    Sources in the order of their keys take the weights in turn. A target stops at
    ``max_repeats`` times the source's size, and what it leaves is shared among the others by
    weight. That is one water level: target = min(cap, level * weight). Sources are visited by
    the level at which they reach their cap. The table has one row per source.
    """
    named = sizes.groupBy("source_").agg(F.sum("size_").alias("source_size"))
    turn = F.row_number().over(Window.orderBy("source_")) - 1
    named = named.withColumn("weight_", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double"))
    named = named.withColumns({"cap_": F.col("source_size").cast("double") * max_repeats})
    by_level = Window.orderBy(F.col("cap_") / F.col("weight_"), F.col("source_"))
    before, rest = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap_").over(before), F.lit(0.0))
    named = named.withColumn("level_", left / F.sum("weight_").over(rest))
    free = F.col("cap_") > F.col("level_") * F.col("weight_")
    # Levels only rise while capped sources are taken out, so the first free source has the final one.
    final = F.min(F.when(free, F.struct((F.col("cap_") / F.col("weight_")).alias("at"), F.col("source_"), F.col("level_")))).over(everything)
    return named.withColumn("final_", final["level_"]).select(
        "source_", "source_size", F.when(free, F.col("final_") * F.col("weight_")).otherwise(F.col("cap_")).alias("target")
    )


def _served() -> Column:
    return F.when(F.col("size_") <= F.col("target"), F.col("size_")).otherwise(0)


def _timed(queued: DataFrame, ranges: DataFrame) -> DataFrame:
    """Append ``done_``, the words of the source's queue up to and including the row."""
    own = Window.partitionBy("source_", "range_").orderBy("place_", "tie_", "size_").rowsBetween(Window.unboundedPreceding, 0)
    return queued.join(ranges, ["source_", "range_"]).withColumn("done_", F.col("offset_") + F.sum(_served()).over(own))


def _finish(epoch: Column) -> Column:
    """Virtual finish time of a row's copy in this pass over its source (0 is the first pass)."""
    return (F.col("done_") + epoch * F.col("queue_")) / F.col("target")


def _copies(max_repeats: int) -> Column:
    """How many copies of the row are served: those half done by virtual time 1."""
    half = F.col("size_") / (2 * F.col("target"))
    return sum((F.when((_served() > 0) & (_finish(F.lit(e)) - half <= 1), 1).otherwise(0) for e in range(max_repeats)), F.lit(0))


def _plan(docs: DataFrame, weights, max_repeats, seed) -> tuple[DataFrame, DataFrame]:
    shared_dir(docs.sparkSession)
    light = _queued(docs.select("doc_id", "source", "text"), F.col("doc_id"), F.col("source"), whole_text(), seed).drop("text", "source").checkpoint()
    targets = source_targets(light, weights, max_repeats)
    sums = light.join(targets, "source_").groupBy("source_", "range_", "source_size", "target").agg(F.sum(_served()).alias("words_"))
    source = Window.partitionBy("source_")
    earlier = source.orderBy("range_").rowsBetween(Window.unboundedPreceding, -1)
    ranges = sums.withColumns({"offset_": F.coalesce(F.sum("words_").over(earlier), F.lit(0)), "queue_": F.sum("words_").over(source)})
    # By both keys, so that a large source is spread over tasks when its rows join their ranges.
    ranges = ranges.drop("words_").repartition("source_", "range_").checkpoint()
    return _timed(light, ranges), ranges


def mix_plan(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 7) -> DataFrame:
    """Per document: size, its source's size and target, and the copies and words the mix takes."""
    timed, _ = _plan(docs, weights, max_repeats, seed)
    return timed.withColumn("copies", _copies(max_repeats)).select(
        "doc_id", F.col("size_").alias("size"), "source_size", "target", "copies", (F.col("size_") * F.col("copies")).cast("long").alias("taken")
    )


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 7) -> DataFrame:
    """The mix itself: the rows of ``docs``, repeated as planned, in order of virtual finish time."""
    _, ranges = _plan(docs, weights, max_repeats, seed)
    rows = _queued(packed(docs), F.col("document.doc_id"), F.col("document.source"), whole_text("document.text"), seed)
    timed = _timed(rows, ranges).filter(_copies(max_repeats) > 0)
    served = timed.withColumn("epoch_", F.explode(F.sequence(F.lit(0), _copies(max_repeats) - 1)))
    return unpacked(served.orderBy(_finish(F.col("epoch_"))))
