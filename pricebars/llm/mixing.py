"""Mixing sources to target weights by weighted sampling without replacement, with built-in functions only.

Sources get a share of a word budget by weight, at most a number of times their own size. Whole passes
over a source come first; the rest of its target is filled in the order of Efraimidis-Spirakis keys:
exponential random keys divided by each document's quality weight, least first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pricebars.llm.components import saved
from pricebars.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
BUDGET = 1.5
MOST_EPOCHS = 2
#: Key ranges for each doubling of the key. Only the range that holds the end of a source's budget is sorted row by
#: row; exponential keys put at most a thousandth of a source's rows into one range, whatever their weights.
RANGES = 256


def source_targets(sources: DataFrame, weights=WEIGHTS, budget=BUDGET, most_epochs=MOST_EPOCHS) -> DataFrame:
    """(source, source_size, target): the words to take from each of ``sources`` (source, source_size).

    Sources in code point order, null last, take ``weights`` in turn and share ``budget`` times all
    words. A source whose share is above ``most_epochs`` times its size gets that; what is left is
    shared among the others by weight, until none is above. Each turn of this is one sum over the sources.
    """
    # The identifier holds the sorted partition in its upper bits and the row within it in the 33 lower ones.
    place = F.monotonically_increasing_id().alias("place")
    ordered = saved(sources.orderBy(F.asc_nulls_last("source")).select("source", "source_size", place), "sources")
    part = F.shiftright("place", 33).alias("part")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy(part).count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    number = F.col("first") + F.col("place").bitwiseAND((1 << 33) - 1)
    weight = F.get(F.array(*[F.lit(float(each)) for each in weights]), (number % len(weights)).cast("int"))
    weighted = saved(ordered.withColumn("part", part).join(parts, "part").select("source", "source_size", weight.alias("weight")), "sources")

    most = (most_epochs * F.col("source_size")).cast("double")
    total, free = weighted.agg(F.sum("source_size"), F.sum("weight")).first()
    left, n_full = budget * (total or 0), 0
    while True:
        share = F.lit(left) * F.col("weight") / F.lit(free or 1.0)
        full = share > most
        known = n_full
        n_full, given, free = weighted.agg(F.count_if(full), F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        if n_full == known or not free:
            return weighted.select("source", "source_size", F.least(share, most).alias("target"))
        left = budget * total - given


def quality_weight() -> Column:
    """A text's weight in sampling, 0.1 to 1: less for more symbols in place of words."""
    symbols = F.regexp_count(F.coalesce("text", F.lit("")), F.lit("[#*$%&|<>]"))
    return F.greatest(F.lit(0.1), 1 - symbols / F.greatest(F.col("size"), F.lit(1)))


def mixed_documents(docs: DataFrame, weight: Column | None = None, seed: int = 11) -> DataFrame:
    """How much of every row of ``docs`` (doc_id, text, source; more columns are ignored) the mix takes.

    Returns one row per input row: doc_id, source, size (words), source_size, target (words wanted from
    its source), taken and fingerprint (a hash of the text). taken is the number of words that the mix
    takes from the row, repeats counted: whole passes times size, and once more if the row's key is
    within the rest of its source's target; the row at the end of the budget gives the words that are
    left. The same input gives the same mix. Null texts have size 0; null is a source of its own.
    ``weight`` is a column of quality weights in (0, 1] over (text, size).

    One scan measures the texts. Sizes are summed by source and key range, so only the one range per
    source in which its budget ends is sorted; texts aren't shuffled. Sources may be many: their targets
    are worked out in Spark.
    """
    sized = docs.select(
        "doc_id",
        "source",
        "text",
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("size"),
    )
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = sized.select(
        "doc_id",
        "source",
        "size",
        F.xxhash64("text").alias("fingerprint"),
        (-F.log(uniform) / (quality_weight() if weight is None else weight)).alias("key"),
    )
    keyed = saved(drawn.withColumn("range", F.floor(F.log2("key") * RANGES).cast("int")), "keys")

    ranges = saved(keyed.groupBy("source", "range").agg(F.sum("size").alias("size")), "ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("size").alias("source_size"))).withColumnRenamed("source", "planned")
    along = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    filled = ranges.withColumn("filled", F.sum("size").over(along)).join(targets, F.col("source").eqNullSafe(F.col("planned")))
    rest = F.expr("CASE WHEN source_size > 0 THEN floor(target) % source_size ELSE 0 END")
    last = F.min(F.when(F.col("filled") > rest, F.struct("range", (rest - F.col("filled") + F.col("size")).alias("room"))))
    plans = saved(
        filled.groupBy("planned", "source_size", "target").agg(last.alias("last")).select(
            "planned", "source_size", "target",
            F.expr("CASE WHEN source_size > 0 THEN floor(target) div source_size ELSE 0 END").alias("epochs"),
            F.coalesce("last.room", F.lit(0)).alias("room"),
            F.coalesce("last.range", F.lit((1 << 31) - 1)).alias("end"),
        ),
        "plans",
    )
    planned = keyed.join(plans, F.col("source").eqNullSafe(F.col("planned")))
    whole = planned.where("range <> end").withColumn("part", F.when(F.col("range") < F.col("end"), F.col("size")).otherwise(0))
    order = Window.partitionBy("source").orderBy("key", "doc_id", "fingerprint").rowsBetween(Window.unboundedPreceding, 0)
    room = F.col("room") - F.sum("size").over(order) + F.col("size")
    edge = planned.where("range = end").withColumn("part", F.greatest(F.lit(0), F.least(room, F.col("size"))))
    return whole.unionByName(edge).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("epochs") * F.col("size") + F.col("part")).cast("long").alias("taken"),
        "fingerprint",
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document."""
    return mixed_documents(read_table(spark, data_dir, "documents")).drop("fingerprint")
