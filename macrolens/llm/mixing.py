"""Mixing sources to target weights by hash thresholds, without sorting documents.

Every source has a target number of words. A source takes whole passes over its
documents as often as the target covers it, and in the last, partial pass the
documents whose hash lies below a threshold. The threshold is read from
histograms of words by hash bucket: the first histogram finds the bucket in which
the budget ends, a second one splits that bucket alone. Thresholds are nested: a
larger budget keeps every document that a smaller one takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrolens.llm.tables import with_small, written

#: Buckets of each histogram. Two levels place a threshold to one part in a million of a source.
BUCKETS = 1024
#: No source, and so no document, is repeated beyond this.
MOST_REPEATS = 3
WEIGHTS = (5, 2, 1)


def count_words(text):
    """Number of runs of characters other than space and the ASCII controls 9 to 13."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Add each source's ``target`` to a table of ``source`` and ``source_size``.

    Sources in order of code points, null last, get the weights in turn and share
    all words by weight. No target exceeds ``most`` times the source's size; what
    is above is shared by weight among the others until none is above. That ends
    at one level for all open sources: those with the least room for their
    weight fill up first, so running sums in that order give it. The table has
    a row for each source, not for documents.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.get(F.lit(list(weights)).cast("array<double>"), (place % len(weights)).cast("int"))
    room = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most))
    order, every = Window.orderBy(F.col("limit") / F.col("weight"), "source"), Window.partitionBy()
    full = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    still_open = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    # The level if the sources before this one are full, and this one and the rest are open.
    levels = room.withColumn("level", (F.sum("source_size").over(every) - full) / still_open).withColumn("nth", F.row_number().over(order))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("nth"))
    level = levels.withColumn("fits", fits).withColumn("level", F.min_by("level", "fits").over(every))
    target = F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return level.select("source", "source_size", target.alias("target"))


def _cut(histogram: DataFrame, bucket: str, budget) -> DataFrame:
    """Per source: the bucket in which ``budget`` words end, and the words in the buckets before it."""
    upto = F.sum("words").over(Window.partitionBy("source_id").orderBy(bucket))
    running = histogram.withColumn("before", upto - F.col("words")).where(F.col("before") <= budget)
    return running.groupBy("source_id").agg(F.max(bucket).alias(f"{bucket}_cut"), F.max_by("before", bucket).alias(f"{bucket}_before"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """How many words of every document the mix takes.

    Returns ``doc_id``, ``size`` (its words), ``source_size``, ``target`` (its
    source's) and ``taken`` (words taken, repeats counted), one row per input row.
    Documents are picked by a hash of ``doc_id``, so reruns agree; rows that repeat
    an id are picked together. Null texts have no words, a null source is a
    source, and an empty table gives no rows.
    """
    pick = F.xxhash64(F.lit("mix"), F.col("doc_id"))
    sized = written(docs.select(
        "doc_id", F.col("source").cast("string").alias("source"), count_words(F.col("text")).alias("size"),
        F.pmod(pick, F.lit(BUCKETS)).cast("int").alias("bucket"),
        F.pmod(F.shiftright(pick, 20), F.lit(BUCKETS)).cast("int").alias("fine")), "mix-sizes")
    # The only aggregation over documents: hot sources shrink to their buckets before the shuffle.
    coarse = written(sized.groupBy("source", "bucket").agg(F.sum("size").alias("words")), "mix-histogram")
    sources = coarse.groupBy("source").agg(F.sum("words").alias("source_size"))
    plan = source_targets(sources, weights, most).withColumn("source_id", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = written(plan.withColumn("passes", whole.cast("long")).withColumn(
        "budget", F.col("target") - F.col("passes") * F.col("source_size")).drop("source"), "mix-plan")
    n = plan.count()

    keyed = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    sized, coarse = sized.withColumn("source_id", keyed), coarse.withColumn("source_id", keyed)
    first = _cut(coarse.join(with_small(plan.select("source_id", "budget"), n), "source_id"), "bucket", F.col("budget"))
    plan = written(plan.join(first, "source_id").withColumn("rest", F.col("budget") - F.col("bucket_before")), "mix-cut")
    edge = plan.select("source_id", F.col("bucket_cut").alias("bucket"), "rest")
    split = sized.join(with_small(edge, n), ["source_id", "bucket"]).groupBy("source_id", "rest", "fine").agg(F.sum("size").alias("words"))
    # The bucket in which the rest ends is taken if that comes nearer to the target than leaving it.
    last = split.withColumn("before", F.sum("words").over(Window.partitionBy("source_id").orderBy("fine")) - F.col("words"))
    last = last.where(F.col("before") + F.col("words") / 2 <= F.col("rest")).groupBy("source_id").agg(F.max("fine").alias("fine_cut"))
    plan = written(plan.join(last, "source_id", "left"), "mix-thresholds")

    below = (F.col("bucket") < F.col("bucket_cut")) | ((F.col("bucket") == F.col("bucket_cut")) & (F.col("fine") <= F.coalesce("fine_cut", F.lit(-1))))
    times = F.least(F.col("passes") + below.cast("long"), F.lit(most))
    return sized.join(with_small(plan, n), "source_id").select("doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken"))


def mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them; documents without words are left out.

    Rows without ``doc_id`` are left out too, as their share can't be looked up.
    """
    taken = written(mix(docs, weights, most).where("taken > 0 and doc_id is not null").select(
        "doc_id", (F.col("taken") / F.col("size")).cast("int").alias("mix_times")).distinct(), "mix-taken")
    # Packed, so that columns of any name pass through.
    chosen = docs.select("doc_id", F.struct("*").alias("document")).join(with_small(taken, taken.count()), "doc_id")
    return chosen.select("document", F.explode(F.sequence(F.lit(1), "mix_times"))).select("document.*")
