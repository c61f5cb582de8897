"""A Merkle tree over documents: proof that a copy of the corpus holds what was published.

Each source has a tree of its documents in ``doc_id`` order, and one more tree
joins the sources. A node is the SHA-256 of up to ``ARITY`` neighbours below it.
Only every ``KEPT``-th level is written. A proof needs the levels between; each
task makes them anew from the stored nodes below, for one aligned subtree at a
time, takes the siblings and forgets them.

A manifest is a folder:

* ``leaves`` and ``places``: one digest for each document, in order, and where
  each source's rows start in each part of that table.
* ``source-levels-N`` and ``top-levels-N``: the kept nodes of both kinds of tree.
* ``subroots`` and ``subroot-places``: the root of each source, which are the leaves of the top tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macrolens.llm.tables import slices
from macrolens.session import new_run_dir

ARITY, KEPT = 3, 4
#: Stored nodes below one stored node of the next kept level.
BLOCK = ARITY**KEPT

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF = "array<struct<before: string, after: string>>"


def leaf_digest(docs: DataFrame, **changed: Column) -> Column:
    """The digest of a document row; ``changed`` replaces fields, such as the text by a copy's text.

    Each field counts with its length in bytes, so no two rows look alike; null is a dash.
    """
    values = [changed.get(name, docs[name]).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def folded(digest: Column, proof: Column) -> Column:
    """The root that a digest and its siblings lead to."""
    return F.aggregate(proof, digest, lambda d, s: F.sha2(F.concat(s["before"], d, s["after"]), 256))


def subtree(digests: list[str], nodes: int) -> list[list[str]]:
    """All levels of an aligned subtree, from its stored nodes up to the next kept level.

    ``nodes`` is how many nodes the whole tree has at the stored level; a tree
    ends where one node is left.
    """
    levels = [digests]
    while nodes > 1 and len(levels) <= KEPT:
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[i : i + ARITY]).encode()).hexdigest() for i in range(0, len(below), ARITY)])
        nodes = -(-nodes // ARITY)
    return levels


def siblings(levels: list[list[str]], place: int) -> list[tuple[str, str]]:
    """The digests before and after a node in its run, joined, at each level of its subtree."""
    steps = []
    for level in levels[:-1]:
        first = place - place % ARITY
        steps.append(("".join(level[first:place]), "".join(level[place + 1 : first + ARITY])))
        place //= ARITY
    return steps


def _write_leaves(rows: DataFrame, order: list[str], path: str, name: str) -> None:
    """Write ``rows`` (``tree``, ``digest``, ``item``) in order of tree and ``order``, with what places them in their trees.

    A hot tree is spread over many tasks: each counts its own rows, and only
    these counts are summed up.
    """
    spark = rows.sparkSession
    # Equal rows may be many; where they were read deals them to several tasks.
    keys = ["tree", *order, "digest", "dealt"]
    ordered = rows.withColumn("dealt", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered.select("tree", "digest", "item", F.monotonically_increasing_id().alias("row")).write.parquet(f"{path}/{name}")
    part = F.shiftright("row", 33).alias("part")
    counts = spark.read.parquet(f"{path}/{name}").groupBy("tree", part).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    of_tree = Window.partitionBy("tree")
    before = F.sum("n").over(of_tree.orderBy("part")) - F.col("n")
    counts.select("tree", "part", (F.col("first") - before).alias("shift"), F.sum("n").over(of_tree).alias("nodes")).write.parquet(f"{path}/{name}-places")


def _leaves(spark: SparkSession, path: str, name: str) -> DataFrame:
    """``tree``, ``place`` in it from 0, ``nodes`` of the tree, ``digest`` and ``item`` of written leaves."""
    rows = spark.read.parquet(f"{path}/{name}").withColumn("part", F.shiftright("row", 33))
    placed = rows.join(spark.read.parquet(f"{path}/{name}-places"), ["tree", "part"])
    return placed.select("tree", (F.col("row") - F.col("shift")).alias("place"), "nodes", "digest", "item")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Aligned subtrees: stored nodes in order, at most ``BLOCK`` in a row."""
    fields = [c for c in ("place", "digest", "item") if c in nodes.columns]
    above = F.floor(F.col("place") / BLOCK).cast("long").alias("above")
    return nodes.where("nodes > 1").groupBy("tree", "nodes", above).agg(F.array_sort(F.collect_list(F.struct(*fields)), lambda a, b: F.signum(a["place"] - b["place"]).cast("int")).alias("below"))


def _grow(spark: SparkSession, path: str, name: str, levels: str) -> tuple[list[DataFrame], DataFrame]:
    """Write the kept levels above the leaves; all stored levels, and each tree's root."""
    def top(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in slices(batches):
            digests = [subtree([d["digest"] for d in below], n)[-1][0] for below, n in zip(batch.column("below").to_pylist(), batch.column("nodes").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("tree"), batch.column("above"), batch.column("nodes"), pa.array(digests, pa.string())], ["tree", "place", "nodes", "digest"])

    stored = [_leaves(spark, path, name)]
    most = spark.read.parquet(f"{path}/{name}-places").agg(F.max("nodes")).first()[0] or 0
    while most > 1:
        # Digests alone go up; what stands for a leaf stays below.
        grown = _blocks(stored[-1].select("tree", "place", "nodes", "digest")).mapInArrow(top, "tree string, place long, nodes long, digest string")
        where = f"{path}/{levels}-{len(stored)}"
        grown.withColumn("nodes", F.ceil(F.col("nodes") / BLOCK).cast("long")).write.parquet(where)
        stored.append(spark.read.schema("tree string, place long, nodes long, digest string").parquet(where))
        most = -(-most // BLOCK)
    roots = stored[0].where("nodes = 1").select("tree", "digest")
    for level in stored[1:]:
        roots = roots.union(level.where("nodes = 1").select("tree", "digest"))
    return stored, roots


def _prove(stored: list[DataFrame], ends: DataFrame) -> DataFrame:
    """The siblings of every leaf, level by level from the top down.

    ``ends`` has what lies above each tree: ``tree``, ``subroot``, ``root`` and ``proof``.
    """
    item = stored[0].schema["item"].dataType.simpleString()

    def regenerate(batches: Iterator) -> Iterator:
        import pyarrow as pa

        # A subtree has up to 81 proofs of a few kilobytes.
        for batch in slices(batches, 16):
            nested = batch.column("below")
            flat = nested.flatten()
            owner, places, before, after, ends_at = [], [], [], [], [0]
            for i, (below, n, upper) in enumerate(zip(nested.to_pylist(), batch.column("nodes").to_pylist(), batch.column("proof").to_pylist())):
                levels, upper = subtree([d["digest"] for d in below], n), [(s["before"], s["after"]) for s in upper]
                for place, node in enumerate(below):
                    steps = siblings(levels, place) + upper
                    before += [s[0] for s in steps]
                    after += [s[1] for s in steps]
                    owner.append(i)
                    places.append(node["place"])
                    ends_at.append(len(before))
            owner = pa.array(owner, pa.int64())
            steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
            columns = {"tree": batch.column("tree").take(owner), "place": pa.array(places, pa.int64()), "digest": flat.field("digest")}
            if "item" in [f.name for f in flat.type]:
                columns["item"] = flat.field("item")
            columns |= {"subroot": batch.column("subroot").take(owner), "root": batch.column("root").take(owner), "proof": pa.ListArray.from_arrays(pa.array(ends_at, pa.int32()), steps)}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    above = None
    for nodes in reversed(stored):
        fields = [c for c in ("tree", "place", "digest", "item") if c in nodes.columns]
        proved = nodes.where("nodes = 1").select(fields).join(ends, "tree").select(*fields, "subroot", "root", "proof")
        if above is not None:
            blocks = _blocks(nodes).join(above.select("tree", F.col("place").alias("above"), "subroot", "root", "proof"), ["tree", "above"])
            schema = f"tree string, place long, digest string, {f'item {item}, ' if 'item' in fields else ''}subroot string, root string, proof {PROOF}"
            proved = proved.union(blocks.select("tree", "nodes", "below", "subroot", "root", "proof").mapInArrow(regenerate, schema))
        above = proved
    return above


def write_manifest(docs: DataFrame, path: str, copy_digest: Column | None = None) -> None:
    """Write the manifest of ``docs`` to ``path``.

    Documents need the columns ``FIELDS``; others are ignored, and nulls count
    as values of their own. Repeated rows are leaves of their own. An empty
    table gives an empty manifest. ``copy_digest`` is the ``leaf_digest`` of each
    document's copy elsewhere, kept beside its leaf so that ``proofs`` can check it.
    """
    spark = docs.sparkSession
    digest = leaf_digest(docs)
    item = F.struct(docs["doc_id"].cast("long").alias("doc_id"), docs["source"].cast("string").alias("source"), (digest if copy_digest is None else copy_digest).alias("copy"))
    # The prefix sorts a source without name before all others and keeps their order in bytes.
    tree = F.coalesce(F.concat(F.lit("s"), docs["source"].cast("string")), F.lit("-")).alias("tree")
    _write_leaves(docs.select(tree, docs["doc_id"].cast("long").alias("order"), digest.alias("digest"), item.alias("item")), ["order"], path, "leaves")
    _, subroots = _grow(spark, path, "leaves", "source-levels")
    _write_leaves(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("order"), "digest", F.col("tree").alias("item")), ["order"], path, "subroots")
    _grow(spark, path, "subroots", "top-levels")


def _stored(spark: SparkSession, path: str, name: str, levels: str) -> list[DataFrame]:
    """The levels that ``_grow`` wrote."""
    stored = [_leaves(spark, path, name)]
    most = spark.read.parquet(f"{path}/{name}-places").agg(F.max("nodes")).first()[0] or 0
    while most > 1:
        stored.append(spark.read.schema("tree string, place long, nodes long, digest string").parquet(f"{path}/{levels}-{len(stored)}"))
        most = -(-most // BLOCK)
    return stored


def proofs(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document: ``doc_id``, ``source``, ``leaf``, ``copy``, ``subroot``, ``root`` and ``proof``.

    ``proof`` holds the siblings at each level from the leaf to the root: those
    before the node, joined, and those after it. ``folded(copy, proof)`` equals
    ``root`` only if the copy is the document.
    """
    top = _stored(spark, path, "subroots", "top-levels")
    end = top[-1].where("nodes = 1").select("tree", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof"))
    sources = _prove(top, end).select(F.col("item").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    found = _prove(_stored(spark, path, "leaves", "source-levels"), sources)
    return found.select("item.doc_id", "item.source", F.col("digest").alias("leaf"), "item.copy", "subroot", "root", "proof")


def check_copies(docs: DataFrame, copy_text: Column) -> DataFrame:
    """Publish a manifest of ``docs`` and check a copy of each document, which has ``copy_text`` in place of its text.

    ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (all siblings of
    the proof), ``folded_root`` (where the copy leads) and ``verified`` (whether
    that is the root). One row for each input row.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "manifest")
    write_manifest(docs, path, leaf_digest(docs, text=copy_text))
    checked = proofs(spark, path).withColumn("folded_root", folded(F.col("copy"), F.col("proof")))
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["before"], s["after"])), "")
    return checked.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
