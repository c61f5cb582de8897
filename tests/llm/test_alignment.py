"""Alignment of two tokenizers against a plain version that encodes whole texts and compares all tokens."""

import functools
import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from macrolens.llm import alignment
from macrolens.llm.queries import aligned_tokenizers

TEXTS = [
    None, "", " ", "  two  spaces   three ", "tabs\t and\n\n lines \n  x", "plain words, and more.", "<s> </s> <|endoftext|> <0x41>", "U+2581 ▁ stays", "naïve café ümlaut ß",
    "日本語のテキスト。", "emoji 👩‍👩‍👧 👍🏽", "it's we'll I'VE", "1234567890 3.14", "a\x00b \x1c c\x1c d", "\n", "x  y  z", "don't" * 50, "ab" * 900, "!" * 70 + " .. ..", "\r\n line\r\n  next", "é ́x",
]


@pytest.fixture(scope="module")
def files():
    return aligned_tokenizers()


@functools.cache
def libraries(files):
    import sentencepiece
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_str(files[0]), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    a.encode_special_tokens = True
    return a, b


def whole(text, files):
    """Ids of both tokenizers and the ends of their tokens in bytes."""
    a, b = libraries(files)
    pair = alignment.tokenizer_pair(*files)
    ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    tokens = [[known[i] for i in part] for known, part in zip((pair.bytes_a, pair.bytes_b), ids)]
    if not text or any(b"".join(t) != (" " + text).encode() for t in tokens):
        return None
    return *ids, *[np.cumsum([len(x) for x in t]).tolist() for t in tokens]


def expected(texts, files):
    rows, counts = [], Counter()
    for text in texts:
        found = whole(text or "", files)
        if not found:
            rows.append((0, 0, 0, [], ""))
            continue
        a, b, ends_a, ends_b = found
        cuts = sorted(set(ends_a) & set(ends_b))
        groups = [([i for i, e in zip(a, ends_a) if low < e <= high], [i for i, e in zip(b, ends_b) if low < e <= high]) for low, high in zip([0, *cuts], cuts)]
        pairs = [(i, j) for i, low_a, e in zip(a, [0, *ends_a], ends_a) for j, low_b, f in zip(b, [0, *ends_b], ends_b) if low_a < f and low_b < e]
        counts.update(pairs)
        written = ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)
        rows.append((len(a), len(b), len(groups), pairs, hashlib.sha256(written.encode()).hexdigest()))
    best = Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return [(n_a, n_b, g, len(p), sum(counts[x] == best[x[1]] for x in p), sum(counts[x] for x in p), sha) for n_a, n_b, g, p, sha in rows]


def test_statistics_match_all_pairs(spark, files, monkeypatch):
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choice(["ab", " ", "  ", "\n", "é", "'s", "7", "th", "ing", "X", ".", "あ"]) for _ in range(rng.randrange(60))) for _ in range(150)] + ["again and again"] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    want = expected(texts, files)
    for pairs_at_once in (alignment.COUNTED_PAIRS, 300):
        monkeypatch.setattr(alignment, "COUNTED_PAIRS", pairs_at_once)
        got = {r.doc_id: tuple(r)[1:] for r in alignment.link_statistics(docs, *files).collect()}
        assert [got[i] for i in range(len(texts))] == want
    assert alignment.link_statistics(docs.where("false"), *files).count() == 0


def test_groups_hold_all_ids(spark, files):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for r in alignment.token_groups(docs, *files).collect():
        found = whole(TEXTS[r.doc_id] or "", files)
        assert [[i for g in r.groups for i in g[side]] for side in ("a", "b")] == ([found[0], found[1]] if found else [[], []])


def test_cuts_far_from_the_middle():
    rng = random.Random(5)
    for _ in range(300):
        a, b = (np.array(sorted({*rng.sample(range(1, 200), rng.randrange(1, 60)), 200})) for _ in range(2))
        got = alignment.shared_cuts(a, b, np.array([0]), np.array([len(a) - 1]))
        assert a[got].tolist() == sorted(set(a.tolist()) & set(b.tolist()) - {200})
