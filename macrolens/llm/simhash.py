"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint has 64 bits, voted by the XXH64 hashes of word shingles. Two
fingerprints at most ``max_bits`` apart are linked, and documents connected by
links form a group.

Links are found by meeting in the middle: when every fingerprint is dealt to
all values within half the radius (its ball), two fingerprints within the
radius share a value. A full ball has 2,081 values at four bits, so it is
reserved for crowded places:

1. Each fingerprint is dealt to small balls around two thirds of its bits. Of
   ``r`` differing bits some two thirds hold at most ``2r/3``, so every link
   meets in one of the three choices. A value that exactly two fingerprints
   share names its pair, which is then verified on all bits.
2. Fingerprints that meet two or more others at a value are dealt to their full
   balls. Whatever meets there is within the radius by the triangle inequality,
   and a ball holds a bounded number of distinct fingerprints, so linking each
   to the next one suffices; no group is expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrolens.llm.tables import slices, with_small, without_ids, written

SEED = 42
#: Bit ranges of the three parts of a fingerprint.
THIRDS = ((0, 22), (22, 43), (43, 64))


def fingerprint_texts(texts: list[str | None], words_per_shingle: int) -> list[int]:
    """Signed 64-bit fingerprints; a text without words has fingerprint zero."""
    import numpy as np
    import xxhash

    digest = partial(xxhash.xxh64_intdigest, seed=SEED)
    out = []
    for text in texts:
        # On bytes, lower() and split() know ASCII only.
        words = (text or "").encode("utf-8", "replace").lower().split()
        if not words:
            out.append(0)
            continue
        if len(words) <= words_per_shingle:
            shingles = [b" ".join(words)]
        else:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle))))
        hashes = np.fromiter(map(digest, shingles), ">u8")
        votes = np.zeros(64, np.int64)
        for start in range(0, len(hashes), 1 << 16):
            part = hashes[start : start + (1 << 16)]
            votes += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
        bits = np.packbits(2 * votes > len(hashes))
        out.append(int.from_bytes(bits.tobytes(), "big", signed=True))
    return out


def fingerprints(docs: DataFrame, words_per_shingle: int = 4) -> DataFrame:
    """``doc_id`` and its ``fp`` (signed 64-bit) for every document."""

    def scan(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in slices(batches):
            values = fingerprint_texts(batch.column(1).to_pylist(), words_per_shingle)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, "doc_id long, fp long")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _ball(positions: list[int], radius: int) -> list[int]:
    """All masks that flip up to ``radius`` of the given bits."""
    return [_signed(sum(1 << b for b in flips)) for k in range(radius + 1) for flips in combinations(positions, k)]


def _deal(fps: DataFrame, keep: int, masks: list[int]) -> DataFrame:
    """``fp`` beside every ``spot`` that its kept bits reach by one of the masks."""
    flips = F.explode(F.lit(masks).cast("array<bigint>"))
    return fps.select("fp", flips.alias("flip")).select(
        "fp", F.col("fp").bitwiseAND(F.lit(_signed(keep))).bitwiseXOR(F.col("flip")).alias("spot"))


def links(fps: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a < b`` that connect all distinct ``fp`` at most ``max_bits`` apart.

    Not every close pair is listed, but any two close fingerprints are
    connected through listed ones.
    """
    dealt = None
    for part, (low, high) in enumerate(THIRDS):
        rest = [b for b in range(64) if not low <= b < high]
        radius = (2 * max_bits // 3 + 1) // 2
        one = _deal(fps, sum(1 << b for b in rest), _ball(rest, radius)).withColumn("part", F.lit(part))
        dealt = one if dealt is None else dealt.unionByName(one)
    spots = dealt.groupBy("part", "spot").agg(F.count(F.lit(1)).alias("n"), F.min("fp").alias("a"), F.max("fp").alias("b"))
    met = written(spots.where("n > 1"), "simhash-spots")
    pairs = met.where("n = 2").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).select("a", "b")

    busy = met.where("n > 2").select("part", "spot")
    crowded = dealt.join(with_small(busy, busy.count()), ["part", "spot"], "left_semi").select("fp").distinct()
    balls = _deal(written(crowded, "simhash-crowded").repartition("fp"), (1 << 64) - 1, _ball(list(range(64)), (max_bits + 1) // 2))
    near = balls.select(F.lag("fp").over(Window.partitionBy("spot").orderBy("fp")).alias("a"), F.col("fp").alias("b"))
    near = near.where(F.col("a").isNotNull() & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
    return pairs.unionByName(near).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node it is connected to (``root``), for every linked node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours too. The number
    of rounds grows with the logarithm of a component's diameter.
    """
    def state(df: DataFrame):
        return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = written(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), "links")
    before = state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("m").alias("a"), "b").distinct()
        least = large.groupBy("b").agg(F.min("a").alias("m"))
        small = large.join(least, "b")
        edges = written(
            small.select(F.col("m").alias("a"), "b").unionByName(small.where("a > m").select(F.col("m").alias("a"), F.col("a").alias("b"))).distinct(),
            "links")
        now = state(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("b").alias("node"), F.col("a").alias("root")).unionByName(
        edges.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())


def near_duplicates(docs: DataFrame, words_per_shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Every document with its fingerprint and the smallest ``doc_id`` of its group.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, one row per input row. Null and empty texts share
    fingerprint zero and are linked like any other. Repeated rows give repeated
    results; rows without ``doc_id`` take part but never name a group.
    """
    marked = written(fingerprints(docs, words_per_shingle), "simhash")
    known = written(marked.groupBy("fp").agg(F.min("doc_id").alias("first_doc")), "simhash-distinct")
    roots = written(components(links(known.select("fp"), max_bits)), "simhash-roots")
    linked = known.join(roots, known.fp == roots.node, "left").select("fp", "first_doc", F.coalesce("root", "fp").alias("root"))
    first = linked.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    named = linked.join(first, "root").select("fp", "component_id")
    # A fingerprint shared by very many copies makes a large key; adaptive execution splits it in this join.
    return marked.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, words_per_shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents without near duplicates: of each group the smallest ``doc_id`` stays.

    Rows that repeat a ``doc_id`` count as copies, so one of them stays. Rows
    without ``doc_id`` stay, as nothing names them.
    """
    found = written(near_duplicates(docs, words_per_shingle, max_bits).select("doc_id", "component_id"), "simhash-groups")
    dropped = written(found.where("doc_id != component_id").select("doc_id").distinct(), "simhash-dropped")
    kept = without_ids(docs, dropped)
    again = written(found.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id"), "simhash-repeated")
    if again.isEmpty():
        return kept
    return without_ids(kept, again).unionByName(kept.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
