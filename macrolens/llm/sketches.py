"""Document fingerprints by threshold-scaled sketches.

A document's word shingles are hashed, and its fingerprint keeps every hash below
a fixed fraction of the range. Whatever one document keeps, any other that has
the shingle keeps too, so fingerprints are merged by union, and their overlap
estimates how much of a short document a much longer one contains. Documents of
few shingles keep all of them (scale 1 instead of ``FRACTION``), as a fraction of
them would say little; fingerprints of different scales are compared below the
smaller threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrolens.llm.tables import id_range

WORDS = 5
#: One in so many hashes is kept, unless a document has fewer than ``SMALL`` shingles.
FRACTION, SMALL = 8, 128
_BELOW = (1 << 63) // (FRACTION // 2)


def with_sketch(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the sketch of a text column: a struct of ``scale`` and sorted distinct ``hashes``.

    Words are split at white space and compared in lower case. A text of fewer
    than five words has one shingle; a text without words has none. Equal texts
    have equal sketches.
    """
    lowered = F.lower(F.coalesce(F.col(text), F.lit("")))
    words = F.array_remove(F.split(lowered, r"\s+"), "")
    # Columns of their own, so that the word hashes are computed once and not for every shingle.
    df = df.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
    df = df.withColumn("_n", F.size("_words"))
    starts = F.when(F.col("_n") == 0, F.lit([]).cast("array<int>")).otherwise(F.sequence(F.lit(0), F.greatest(F.col("_n") - WORDS, F.lit(0))))
    hashes = F.transform(starts, lambda i: F.xxhash64(*(F.get("_words", i + k) for k in range(WORDS))))
    scale = F.when(F.col("_n") - WORDS + 1 < SMALL, 1).otherwise(FRACTION)
    df = df.withColumn("_scale", scale)
    kept = F.filter(hashes, lambda h: (F.col("_scale") == 1) | ((h >= 0) & (h < _BELOW)))
    sketch = F.struct(F.col("_scale").alias("scale"), F.array_sort(F.array_distinct(kept)).alias("hashes"))
    return df.withColumn(name, sketch).drop("_words", "_n", "_scale")


def merge(a, b):
    """The sketch of two documents' shingles together."""
    scale = F.greatest(a["scale"], b["scale"])
    return F.struct(scale.alias("scale"), F.array_sort(F.array_union(_below(a, scale), _below(b, scale))).alias("hashes"))


def _below(sketch, scale):
    return F.when(sketch["scale"] == scale, sketch["hashes"]).otherwise(F.filter(sketch["hashes"], lambda h: (h >= 0) & (h < _BELOW)))


def containment(df: DataFrame, a: str, b: str, name: str) -> DataFrame:
    """Add the estimated share of the smaller document's shingles that the larger one has, 0 to 1.

    Equal sketches give 1, those of two empty texts included; an empty text is contained in no other.
    """
    scale = F.greatest(F.col(a)["scale"], F.col(b)["scale"])
    df = df.withColumn("_a", _below(F.col(a), scale)).withColumn("_b", _below(F.col(b), scale))
    smaller = F.least(F.size("_a"), F.size("_b"))
    share = F.when(F.col(a) == F.col(b), 1.0).when(smaller == 0, 0.0).otherwise(F.size(F.array_intersect("_a", "_b")) / smaller)
    return df.withColumn(name, share.cast("double")).drop("_a", "_b")


def as_text(sketch):
    """A sketch as ``scale:hash,hash,...`` with hexadecimal hashes in order."""
    return F.concat(sketch["scale"].cast("string"), F.lit(":"), F.array_join(F.transform(sketch["hashes"], lambda h: F.lower(F.hex(h))), ","))


def with_next(docs: DataFrame, columns: list[str], ranges: int) -> DataFrame:
    """Add ``next_<column>`` of the document that follows by ``doc_id``; the first follows the last.

    Documents are dealt by ranges of ids. The first of each range is sent to the
    range before as well, so each range sees where the next one starts, and no
    order over the whole table is needed.
    """
    placed = docs.withColumn("_range", id_range(docs, ranges))
    firsts = {r["_range"]: r["first"] for r in placed.select("_range", "doc_id").groupBy("_range").agg(F.min("doc_id").alias("first")).collect()}
    order = sorted(firsts)
    before = {r: order[i - 1] for i, r in enumerate(order)}
    known = F.lit([firsts.get(r) for r in range(max(order, default=0) + 1)]).cast("array<bigint>")
    previous = F.lit([before.get(r) for r in range(max(order, default=0) + 1)]).cast("array<int>")
    own = F.struct(F.col("_range").alias("to"), F.lit(0).alias("guest"))
    guest = F.struct(F.get(previous, F.col("_range")).alias("to"), F.lit(1).alias("guest"))
    first = F.col("doc_id").eqNullSafe(F.get(known, F.col("_range")))
    dealt = placed.withColumn("_place", F.explode(F.when(first, F.array(own, guest)).otherwise(F.array(own))))
    dealt = dealt.select("*", F.col("_place.to").alias("_to"), F.col("_place.guest").alias("_guest")).drop("_place", "_range")
    order_in = Window.partitionBy("_to").orderBy("_guest", "doc_id")
    following = dealt.select("*", *(F.lead(c).over(order_in).alias(f"next_{c}") for c in columns))
    return following.where("_guest = 0").drop("_to", "_guest")


def compare_edited(docs: DataFrame, ranges: int) -> DataFrame:
    """Fingerprint every document, an edited copy of it, and compare them and the next document.

    In the copy the last half of the characters is replaced by as many from the
    start of the next document. Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next`` (containments). Null texts count as empty.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    pairs = with_next(with_sketch(texts, "text", "sketch"), ["text", "sketch"], ranges)
    pairs = pairs.withColumn("n_chars", F.length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next_text", F.lit(1), half))
    pairs = with_sketch(pairs.withColumn("edited", edited).drop("text", "next_text"), "edited", "edited_sketch")
    pairs = containment(containment(pairs, "sketch", "edited_sketch", "near_edited"), "sketch", "next_sketch", "near_next")
    return pairs.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text(F.col("sketch")).alias("fingerprint"),
                        as_text(F.col("edited_sketch")).alias("edited_fingerprint"), "near_edited", "near_next")
