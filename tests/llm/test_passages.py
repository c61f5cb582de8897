"""Shared passages against a search for every run of repeated words."""

import os
import random
import re
from pathlib import Path

import numpy as np

from macrolens.llm import passages

SCHEMA = "doc_id long, text string, hash long, sources int"


def words(rng, n):
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(n)]


def repeated_words(texts):
    """For each text, in order, which of its words lie in a run that stood before."""
    seen, found = set(), []
    for text in texts:
        covered = [False] * len(text)
        runs = [tuple(text[i : i + passages.LEAST_WORDS]) for i in range(len(text) - passages.LEAST_WORDS + 1)]
        for i, run in enumerate(runs):
            if run in seen:
                covered[i : i + len(run)] = [True] * len(run)
            seen.add(run)
        found.append(covered)
    return found


def test_remaining_text_matches_brute_force(spark):
    rng = random.Random(5)
    shared = [words(rng, n) for n in [25] * 40 + [60] * 20 + [300] * 3]
    texts = []
    for i in range(160):
        text = words(rng, 30)
        for passage in rng.sample(shared, 3):
            text += passage + words(rng, rng.randrange(40))
        texts.append(text)
    texts += [texts[3], texts[3], words(rng, 19) * 2, shared[-1] + shared[-1]]
    rows = [(i, "".join(w + rng.choice([" ", " ", " ", "\n"]) for w in text), 1, 1) for i, text in enumerate(texts)]
    got = {r.doc_id: r for r in passages.without_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    left = expected = 0
    for i, covered in enumerate(repeated_words(texts)):
        new = [w for w, old in zip(texts[i], covered) if not old]
        kept = got[i].text.split()
        # Nothing but repeated words goes, and few of those stay.
        rest = iter(kept)
        assert all(w in rest for w in new)
        assert len(got[i].text) + got[i].removed_chars == len(rows[i][1])
        left, expected = left + len(kept) - len(new), expected + sum(covered)
        assert got[i].shares_passage or not got[i].removed_chars
    assert left < 0.05 * expected
    assert got[160].text.strip() == got[161].text.strip() == "" and got[0].shares_passage


def test_odd_rows(spark):
    long_word, same = "x" * 400_000, "ha " * 50_000
    rows = [(1, None), (2, ""), (3, " \n "), (4, long_word), (5, long_word), (6, same), (7, same + "end"), (None, same), (8, "ü" * 10), (8, "ü" * 10), (9, "one"), (9, "two")]
    got = passages.without_repeated_passages(spark.createDataFrame([(*r, 1, 1) for r in rows + [(10, same)]], SCHEMA)).collect()
    # An equal run of one word goes; all else is too short or differs.
    assert sorted((str(r.doc_id), r.text) for r in got) == sorted([(str(i), t or "") for i, t in rows] + [("10", " ")])
    assert {r.doc_id for r in got if r.shares_passage} == {6, 10}
    assert passages.without_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_chunks_do_not_depend_on_their_place():
    rng = random.Random(8)
    passage = " ".join(words(rng, 400)).encode()
    texts = [passage, b"", b"some words before " + passage + b" and after", b"  "]
    offsets = np.cumsum([0, *map(len, texts)])
    found = passages.chunks_of(np.frombuffer(b"".join(texts), np.uint8), offsets)
    first, other = (set(found.hash[found.text == i].tolist()) for i in (0, 2))
    assert set(found.text.tolist()) == {0, 2} and len(first - other) <= 3 and len(first) > 50


def test_texts_are_shuffled_once_and_never_stored(spark, tmp_dir):
    rng = random.Random(3)
    passage = words(rng, 100)
    rows = [(i, " ".join(words(rng, 400) + passage * (i % 50 == 0)), 1, 1) for i in range(400)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(tmp_dir, "docs"))
    shared = Path(spark.conf.get("spark.checkpoint.dir"))

    def stored():
        return sum(p.stat().st_size for p in shared.rglob("*.parquet"))

    before, limit = stored(), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # large tables are never broadcast
    try:
        found = passages.without_repeated_passages(spark.read.parquet(os.path.join(tmp_dir, "docs")))
        got = {r.doc_id: r for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert {i for i, r in got.items() if r.shares_passage} == set(range(0, 400, 50))
    assert {i for i, r in got.items() if r.removed_chars} == set(range(50, 400, 50))
    assert stored() - before < 0.05 * sum(len(r[1]) for r in rows)
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert len(re.findall(r"ReusedExchange \[doc_id#\d+L, text#\d+\]", plan)) == 2
