"""Mixing sources to target weights, with a cap on how often a source repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brushwork.session import stored

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: A source gives at most so many times its own size.
MAX_EPOCHS = 3
#: Documents of a source are put in seeded order in so many slices.
SLICES = 1024


def word_count(text: Column) -> Column:
    """How many runs of characters other than ASCII white space a text has."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """How many words each source should give: one row per source.

    All targets together equal all sizes together. Sources share by weight; one
    that would exceed `max_epochs` times its size stops there, and the others
    share the excess by weight until none is above. In the order of cap per
    unit of weight, a source is capped if the level left by those before it
    exceeds its own, so prefix sums over the sources find the fixed point.
    """
    by_code_point = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).select(
        "source",
        "source_size",
        F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(by_code_point) - 1, F.lit(len(weights))) + 1).alias("weight"),
        (F.col("source_size") * max_epochs).alias("cap"),
    )
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = ranked.withColumn("level", left / sharing).withColumn("capped", F.col("level") * F.col("weight") > F.col("cap"))
    # The first source that is not capped has the level of all that are not.
    level = F.min(F.when(~F.col("capped"), F.struct(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source", "level"))).over(everything)["level"]
    return levels.select("source", "source_size", F.when(F.col("capped"), F.col("cap")).otherwise(level * F.col("weight")).cast("double").alias("target"))


def _in_seeded_order(rows: DataFrame) -> DataFrame:
    """Add `before`: the words of the same source and class that come earlier in seeded order."""
    group = ["source_key", "large", "slice"]
    earlier = Window.partitionBy("source_key", "large").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy(*group).agg(F.sum("size").alias("slice_size")).select(*group, F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("slices_before"))
    within = Window.partitionBy(*group).orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0))).join(slices, group).withColumn("before", F.col("within") + F.col("slices_before")).drop("within", "slices_before")


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """How often each document goes into the mix.

    Every document is taken as many whole times as its source's target holds
    the source's size; for the rest of the target, documents are taken once
    more in an order that `seed` fixes, those above the source's average size
    first, so that small ones fill the gap that large ones leave. Returns
    doc_id, size, source_size, target, taken (words) and copies, one row per
    input row. A null text has no words, a null source is a source, and a
    source without words gives none.
    """
    sizes = stored(
        docs.select(F.col("doc_id"), F.col("source"), word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", F.lit(seed)).alias("place")),
        "mix-sizes",
    )
    # Null-safe joins on the source use a key that marks null apart from any name.
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("source_key")
    counted = sizes.groupBy("source").agg(F.avg("size").alias("average"))
    targets = source_targets(sizes, weights, max_epochs).select(key, "source_size", "target").join(counted.select(key, "average"), "source_key")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = stored(targets.withColumn("whole", whole).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")), "mix-targets")

    rows = sizes.select("doc_id", key, "size", "place", F.pmod("place", F.lit(SLICES)).alias("slice")).join(targets, "source_key")
    rows = stored(_in_seeded_order(rows.withColumn("large", F.col("size") > F.col("average"))), "mix-order")
    middle = F.col("before") + F.col("size") / 2
    large_size = F.sum(F.when(F.col("large"), F.col("size")).otherwise(0))
    large = rows.groupBy("source_key").agg(large_size.alias("large_size"))
    rows = rows.join(stored(large, "mix-large"), "source_key")
    # Large documents give their share of the rest, small ones what is then missing.
    large_share = F.col("rest") * F.col("large_size") / F.greatest("source_size", F.lit(1))
    again = F.col("large") & (middle <= large_share)
    given = rows.groupBy("source_key").agg(F.sum(F.when(again, F.col("size")).otherwise(0)).alias("given"))
    rows = rows.join(stored(given, "mix-given"), "source_key")
    again = again | (~F.col("large") & (middle <= F.col("rest") - F.col("given")))
    copies = F.least(F.col("whole") + again.cast("int"), F.lit(max_epochs)).cast("long")
    return rows.select("doc_id", "size", "source_size", "target", (copies * F.col("size")).alias("taken"), copies.alias("copies"))
