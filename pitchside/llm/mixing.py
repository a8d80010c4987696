"""Mixes sources to target weights along a training schedule.

The mix takes ``share`` times the words of all documents. Sources are ordered by code point, NULL
last, and given ``weights`` in turn. A source's target follows its weight but stops at ``limit``
times its size; what it leaves is shared among the others by weight, until none is above its limit.

Method: every source has a weight schedule over the training run, which rises or falls linearly by
its ``slope`` (-1 to 1) and integrates to its target. A source's documents stand in a random
order; it is repeated whole as often as the target allows, and once more for the first part of
it. The words that come before a document's copy are the source's cumulative demand there;
inverting the schedule's integral at this demand gives the copy's training position, from 0 to 1.
Sorting by position gives the training order. Only built-in functions are used, and running sums are
taken over small hashed pieces of a source, so that a source with most of the rows is spread.

Rows and values: NULL and empty texts have no words, and are taken as often as their place in the
order says. Rows that are equal in all columns are separate documents. New columns replace the
input's columns of the same names. Reruns give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.llm.sharding import row_hash
from pitchside.llm.storage import materialise

#: Rows of all sources that share a piece, about.
PIECE_ROWS = 16_384


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _in_turn(values: tuple[float, ...], place: str) -> Column:
    return F.get(F.array(*(F.lit(float(v)) for v in values)), F.col(place) % len(values))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, limit: float) -> DataFrame:
    """Adds ``place`` (in code point order, from 0) and ``target`` to one row per source, with its
    ``source`` and ``source_size``. Sources are few: one row each is sorted together."""
    everything = Window.partitionBy()
    ranked = sizes.withColumn("place", F.row_number().over(Window.orderBy(F.isnull("source"), "source")) - 1)
    ranked = ranked.withColumn("weight", _in_turn(weights, "place")).withColumn("most", limit * F.col("source_size"))
    by_need = Window.orderBy(F.col("most") / F.col("weight"), "place")
    before, onward = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(0, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    # In this order a source is held by its limit if its part of what the earlier ones left exceeds it.
    held = ranked.withColumn("held", left * F.col("weight") / F.sum("weight").over(onward) >= F.col("most"))
    free = lambda c: F.sum(F.when(~F.col("held"), F.col(c))).over(everything)
    rest = share * F.sum("source_size").over(everything) - F.coalesce(
        F.sum(F.when(F.col("held"), F.col("most"))).over(everything), F.lit(0.0))
    target = F.when(F.col("held"), F.col("most")).otherwise(rest * F.col("weight") / free("weight"))
    return held.select("source", "source_size", "place", target.alias("target"))


def plan_mix(documents: DataFrame, size: Column, *, source_col: str = "source", weights: tuple[float, ...] = (5, 2, 1),
             share: float = 1.5, limit: float = 2.0, slopes: tuple[float, ...] = (0.5, 0.0, -0.5), seed: int = 0) -> DataFrame:
    """One row per document: ``row`` (all its columns), ``size``, ``source_size``, ``target`` of its source
    and ``positions``, one training position for each copy that the mix takes."""
    rows = documents.select(F.struct("*").alias("row"), F.col(source_col).alias("source"), size.alias("size"),
                            row_hash(documents, seed, 0).alias("order"))
    pieces = max(1, -(-documents.count() // PIECE_ROWS))
    rows = rows.withColumn("piece", F.pmod(F.xxhash64("order"), F.lit(pieces)))
    sums = materialise(rows.groupBy("source", "piece").agg(F.sum("size").alias("words")), "source-pieces")
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, limit)
    earlier = Window.partitionBy("source").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn("start", F.coalesce(F.sum("words").over(earlier), F.lit(0))).alias("p").join(
        targets.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source"))).select(
        F.col("p.source").alias("from_source"), F.col("p.piece").alias("from_piece"), "start", "source_size", "place", "target")
    starts = materialise(starts, "source-starts")

    running = Window.partitionBy("source", "piece").orderBy("order").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("start") + F.col("within") - F.col("size") / 2
    copies = F.least(F.lit(int(limit)), F.ceil((F.col("target") - middle) / F.greatest("source_size", F.lit(1)))).cast("int")
    slope = _in_turn(slopes, "place")

    def position(copy: Column) -> Column:
        demand = F.least(F.lit(1.0), (copy * F.col("source_size") + middle) / F.greatest("target", F.lit(1.0)))
        return 2 * demand / (1 - slope + F.sqrt((1 - slope) * (1 - slope) + 4 * slope * demand) + F.lit(1e-300))

    return (rows.withColumn("within", F.sum("size").over(running))
            .join(starts, F.col("source").eqNullSafe(F.col("from_source")) & (F.col("piece") == F.col("from_piece")))
            .withColumn("copies", F.greatest(copies, F.lit(0)))
            .select("row", "size", "source_size", "target",
                    F.transform(F.slice(F.sequence(F.lit(0), F.lit(int(limit))), F.lit(1), F.col("copies")), position).alias("positions")))


def mix_documents(documents: DataFrame, *, text_col: str = "text", **options) -> DataFrame:
    """The mixed documents with their own columns, in training order; repeated ones are repeated rows."""
    plan = plan_mix(documents, word_count(F.col(text_col)), **options)
    return plan.select("row", F.explode("positions").alias("position")).orderBy("position").select("row.*")
