"""Byte-pair encoding of texts of any length, and back.

A tokenizer needs a whole word to encode it, and text without white space can be
one endless word. So long text is cut in halves until the pieces are short, no
matter where, and the pieces are encoded on their own. Two neighbours are then
joined: a window around the cut is encoded again and grows until its first token
and one behind the cut are tokens that the neighbours have there too. All tokens
up to them are right then, as byte-pair encoding only depends on which tokens
stand side by side. Joined halves are joined in turn.

Works for tokenizers of the tokenizers library that drop white space and mark the
last token of a word.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolens.llm.tables import lasting, slices
from macrolens.llm.tokens import word_encoder

#: Longest piece that is encoded at once, and longest text whose pieces one task encodes; both in characters.
PIECE, ONE_TASK = 8_192, 65_536
#: Tokens on each side of a cut that the first window holds.
WINDOW = 4
WORD_END = "</w>"

_CONTROL = re.compile(r"[\x1c-\x1f]")


class TextEncoder:
    """A tokenizer whose steps can be used one by one."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        settings = json.loads(tokenizer_json)
        self.normalizer = Tokenizer.from_str(tokenizer_json).normalizer
        # Normal text is not made normal a second time, and special tokens are found before.
        self.normal = Tokenizer.from_str(json.dumps(settings | {"normalizer": None}))
        self.normal.encode_special_tokens = True
        self.by_word = word_encoder(self.normal, 4)
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.at_special = re.compile("|".join(f"({re.escape(t)})" for t in sorted(self.special, key=len, reverse=True)) or "(?!)")
        self.length = [0] * self.normal.get_vocab_size()
        for token, i in self.normal.get_vocab(with_added_tokens=False).items():
            # Each character of a byte-level token is one byte.
            self.length[i] = len(token.removesuffix(WORD_END))

    def parts(self, text: str) -> list[str | int]:
        """Normal text between special tokens, and the ids of these."""
        if "|" not in text and not self.at_special.search(text):
            return [self.made_normal(text)]
        found = [x for x in self.at_special.split(text) if x]
        return [self.special[x] if x in self.special else self.made_normal(x) for x in found]

    def made_normal(self, text: str) -> str:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self.normalizer.normalize_str(text)
        # Python takes four control characters for white space as well.
        return self.normalizer.normalize_str(text) if _CONTROL.search(text) else " ".join(text.lower().split())

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts as little-endian 32-bit integers."""
        parts = [self.parts(t) for t in texts]
        pieces = [halves(p) if isinstance(p, str) else [] for text in parts for p in text]
        encoded = iter(self.by_word([piece for of_part in pieces for piece in of_part]))
        of_part = iter([[(piece, next(encoded)) for piece in x] for x in pieces])
        return [b"".join([self.joined(x) if (x := next(of_part)) else array("I", [p] if isinstance(p, int) else []).tobytes() for p in text]) for text in parts]

    def joined(self, pieces: list[tuple[str, bytes]]) -> bytes:
        """Ids of the text that the pieces make up, from the ids of each."""
        if len(pieces) == 1:
            return pieces[0][1]
        nodes = [(text.encode(), array("I", ids)) for text, ids in pieces]
        while len(nodes) > 1:
            nodes = [self._join(*nodes[i : i + 2]) if i + 1 < len(nodes) else nodes[i] for i in range(0, len(nodes), 2)]
        return nodes[0][1].tobytes()

    def _join(self, left: tuple[bytes, array], right: tuple[bytes, array]) -> tuple[bytes, array]:
        text, cut = left[0] + right[0], len(left[0])
        before, after = left[1], right[1]
        low, first = cut, len(before)  # where the window starts, and its first token
        high, known = cut, {}  # where it ends, and where its tokens behind the cut start
        size = WINDOW
        while True:
            while first and (len(before) - first < size or text[low] & 0xC0 == 0x80):
                first -= 1
                while text[low - 1] == 0x20:
                    low -= 1
                low -= self.length[before[first]]
            while len(known) < len(after) and (len(known) < size or high < len(text) and text[high] & 0xC0 == 0x80):
                while text[high] == 0x20:
                    high += 1
                known[high, after[len(known)]] = len(known)
                high += self.length[after[len(known) - 1]]
            start, stop = (low if first else 0), (high if len(known) < len(after) else len(text))
            new = self.normal.encode(text[start:stop].decode(), add_special_tokens=False).ids
            if first and (not new or new[0] != before[first]):
                size *= 2
                continue
            if stop == len(text):
                return text, before[:first] + array("I", new)
            at, agreed = start, None
            for n, i in enumerate(new):
                while text[at] == 0x20:
                    at += 1
                if (at, i) in known:
                    agreed = n, known[at, i]
                at += self.length[i]
            if agreed:
                return text, before[:first] + array("I", new[: agreed[0]]) + after[agreed[1] :]
            size *= 2


def halves(text: str, most: int | None = None) -> list[str]:
    """The text cut in halves, these in halves and so on, until none is longer than ``most`` characters."""
    pieces = [text]
    while max(map(len, pieces)) > (most or PIECE):
        pieces = [half for p in pieces for half in (p[: len(p) // 2], p[len(p) // 2 :])]
    return pieces


def text_encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder of a tokenizer file's content; a worker keeps it, with its words, from task to task."""
    known = lasting("text encoders")
    if tokenizer_json not in known:
        known[tokenizer_json] = TextEncoder(tokenizer_json)
    return known[tokenizer_json]


def encode(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every whole text, the tokenizer's own ids as little-endian 32-bit integers.

    Texts longer than ``ONE_TASK`` are encoded by several tasks, a piece in each.
    Null texts count as empty and have no ids. One row for each input row,
    repeated ones too; an empty table gives none. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def whole(batches: Iterator) -> Iterator:
        import pyarrow as pa

        encoder = text_encoder(tokenizer_json)
        for batch in slices(batches, 128):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(encoder.encode(batch.column(1).to_pylist()), pa.binary())], ["doc_id", "ids"])

    def cut(batches: Iterator) -> Iterator:
        import pyarrow as pa

        encoder = text_encoder(tokenizer_json)
        for batch in slices(batches, 1):
            row, doc_id, text = (c[0].as_py() for c in batch.columns)
            # A special token belongs to no part of the text; its id is all that is left to join.
            pieces = [(n, special, piece) for n, part in enumerate(encoder.parts(text)) for special, piece in ([(part, "")] if isinstance(part, int) else [(None, p) for p in halves(part)])]
            for at in range(0, len(pieces), 64):
                part, special, piece = zip(*pieces[at : at + 64])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in (([row] * len(part), pa.int64()), ([doc_id] * len(part), pa.int64()), (range(at, at + len(part)), pa.int64()), (part, pa.int64()), (special, pa.int64()), (piece, pa.string()))],
                    ["row", "doc_id", "number", "part", "special", "piece"])

    def encode_pieces(batches: Iterator) -> Iterator:
        import pyarrow as pa

        encoder = text_encoder(tokenizer_json)
        for batch in slices(batches, 32):
            ids = encoder.by_word(batch.column("piece").to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())], [*batch.schema.names, "ids"])

    def join(batches: Iterator) -> Iterator:
        import pyarrow as pa
        from itertools import groupby

        encoder = text_encoder(tokenizer_json)
        for batch in slices(batches, 1):
            out = []
            for _, pieces in groupby(batch.column("pieces")[0].as_py(), key=lambda p: p["part"]):
                pieces = list(pieces)
                special = pieces[0]["special"]
                out.append(encoder.joined([(p["piece"], p["ids"]) for p in pieces]) if special is None else array("I", [special]).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([b"".join(out)], pa.binary())], ["doc_id", "ids"])

    is_long = F.length("text") > ONE_TASK
    long = rows.where(is_long).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    pieces = "row long, doc_id long, number long, part long, special long, piece string"
    dealt = long.mapInArrow(cut, pieces).repartition("row", "number").mapInArrow(encode_pieces, f"{pieces}, ids binary")
    # All pieces of one document, in order.
    collected = dealt.groupBy("row", "doc_id").agg(F.sort_array(F.collect_list(F.struct("number", "part", "special", "piece", "ids"))).alias("pieces"))
    return rows.where(~is_long).mapInArrow(whole, "doc_id long, ids binary").union(collected.select("doc_id", "pieces").mapInArrow(join, "doc_id long, ids binary"))


def decode(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """``encoded`` (``doc_id`` and ``ids``) with ``text``, the tokenizer's text for these ids, special tokens included."""
    def restore(batches: Iterator) -> Iterator:
        import pyarrow as pa

        from tokenizers import Tokenizer

        known = lasting("decoders")
        if tokenizer_json not in known:
            known[tokenizer_json] = Tokenizer.from_str(tokenizer_json)
        tokenizer = known[tokenizer_json]
        for batch in slices(batches, 64):
            texts = tokenizer.decode_batch([array("I", x).tolist() for x in batch.column("ids").to_pylist()], skip_special_tokens=False)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(restore, "doc_id long, ids binary, text string")
