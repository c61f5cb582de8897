"""Texts cut anywhere and joined again against the tokenizer on whole texts."""

import random
from array import array

import pytest
from tokenizers import Tokenizer

from macrolens.llm import bpe
from macrolens.llm.queries import tokenizer_json

PARTS = ["a", "ab", "the", "ing", "'s", "'ll", "'", "\"", ",", ".", "!!", " ", "  ", "\n", "\t", "\xa0", "7", "42", "É", "é", "é", "H̱", "İ", "ß", "日本", "あ", "👩‍👩‍👧", "👍🏽", "한국", "<|", "|>", "<|endoftext|>", "<|ENDOFTEXT|>", "endoftext", "\x1c", "x" * 30]


@pytest.fixture(scope="module")
def encoder():
    return bpe.text_encoder(tokenizer_json())


def made_up(rng, n, parts=PARTS):
    return "".join(rng.choice(parts) for _ in range(n))


@pytest.mark.parametrize("piece", [3, 11, 64])
def test_joined_pieces_equal_whole_texts(encoder, monkeypatch, piece):
    monkeypatch.setattr(bpe, "PIECE", piece)
    rng, whole = random.Random(piece), Tokenizer.from_str(tokenizer_json())
    texts = [made_up(rng, rng.randrange(80), PARTS if i % 3 else rng.sample(PARTS, 4)) for i in range(1_500)]
    texts += ["".join(rng.choice("abcdefghinorstu") for _ in range(700)) for _ in range(20)] + ["a" * 999, "ab" * 400, "!" * 500, "'" * 77 + "s", ""]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert array("I", ids).tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_long_texts_go_to_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(bpe, "PIECE", 50)
    monkeypatch.setattr(bpe, "ONE_TASK", 200)
    rng, whole = random.Random(1), Tokenizer.from_str(tokenizer_json())
    texts = [None, "", "   ", *[made_up(rng, rng.randrange(400)) for _ in range(60)]] + ["same " * 99] * 3
    docs = spark.createDataFrame([(i // 2, t, b"x") for i, t in enumerate(texts)], "doc_id long, text string, ids binary").repartition(3)
    got = bpe.decode(bpe.encode(docs, tokenizer_json()), tokenizer_json()).collect()
    want = []
    for i, text in enumerate(texts):
        ids = whole.encode(text or "", add_special_tokens=False).ids
        want.append((i // 2, ids, whole.decode(ids, skip_special_tokens=False)))
    assert sorted((r.doc_id, array("I", r.ids).tolist(), r.text) for r in got) == sorted(want)
    assert bpe.encode(docs.where("false"), tokenizer_json()).count() == 0
