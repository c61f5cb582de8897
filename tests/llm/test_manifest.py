"""The Merkle manifest against a plain recursive tree in Python."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from macrolens.llm import manifest

DOCS = "doc_id long, source string, lang string, n_chars int, text string, tree string, proof int"


def report(docs):
    """Check made-up copies: those of every second document lost their line breaks."""
    lost = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    return manifest.check_copies(docs, F.when(lost, F.regexp_replace("text", "\n", "")).otherwise(F.col("text")))


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(r, text):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r.doc_id, r.source, r.lang, r.n_chars, text)])


def climb(digests):
    """The root, and for each leaf its siblings on the way there."""
    paths, places = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for i, at in enumerate(places):
            run = at // 3 * 3
            paths[i].append(("".join(digests[run:at]), "".join(digests[at + 1 : run + 3])))
            places[i] = at // 3
        digests = [digest(*digests[i : i + 3]) for i in range(0, len(digests), 3)]
    return digests[0], paths


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "hot" if i % 3 else f"s{i % 7}", "en", i, f"line {i}\nnext", "x", 1) for i in range(1, 700)]
    rows += [(5000 + i, None, None, None, None if i % 2 else "é\n", None, None) for i in range(4)]
    rows += [(6000, "ß", "pt", 0, "", "x", 1), (6001, "Z", "pt", 3, "a\nb", "x", 1)] + [(6002, "hot", "pt", 3, "a\nb", "x", 1)] * 5 + [(None, "", "", 3, "\n", "x", 1)]
    return spark.createDataFrame(rows, DOCS).repartition(5)


def test_every_proof_matches_a_plain_tree(spark, docs):
    sources = defaultdict(list)
    for r in docs.collect():
        sources[r.source].append(r)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in order:
        ordered = sorted(sources[source], key=lambda r: (r.doc_id is not None, r.doc_id or 0))
        trees[source] = (ordered, *climb([leaf(r, r.text) for r in ordered]))
    root, tops = climb([trees[s][1] for s in order])
    want = []
    for source, top in zip(order, tops):
        ordered, subroot, paths = trees[source]
        for r, path in zip(ordered, paths):
            text = r.text.replace("\n", "") if r.text is not None and r.doc_id is not None and _crc(r.doc_id) % 2 == 0 else r.text
            up = leaf(r, text)
            for before, after in path + top:
                up = digest(before, up, after)
            want.append((r.doc_id, leaf(r, r.text), subroot, root, digest(*[b + a for b, a in path + top]), up, up == root))
    got = [tuple(r) for r in report(docs).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert any(r[-1] for r in got) and not all(r[-1] for r in got)


def _crc(doc_id):
    import zlib

    return zlib.crc32(str(doc_id).encode())


def test_one_document_and_none(spark, docs):
    one = report(docs.where("doc_id = 6001")).first()
    assert one.leaf == one.subroot == one.root and one.proof_sha256 == digest("") and one.verified == (one.folded_root == one.root)
    assert report(docs.where("false")).count() == 0


def test_only_some_levels_are_stored(spark, docs, tmp_dir):
    import os

    manifest.write_manifest(docs, f"{tmp_dir}/m")
    assert sorted(x for x in os.listdir(f"{tmp_dir}/m") if "levels" in x) == ["source-levels-1", "source-levels-2", "top-levels-1"]
    rows = manifest.proofs(spark, f"{tmp_dir}/m").withColumn("up", manifest.folded(F.col("leaf"), F.col("proof")))
    assert rows.where("up <> root").count() == 0 and rows.count() == docs.count()
