"""Which tokens of two tokenizers stand for the same text.

Both tokenizers encode a space and the text, so that their first tokens can
agree. Where tokens of both end at the same byte, the text is cut; the tokens
between two cuts are a group. Cuts are found by dividing: a shared end near the
middle splits the tokens in two halves, which are divided in turn; tokens without
a shared end between them stay together.

The first tokenizer is a byte-level one of the tokenizers library, the second a
sentencepiece model that puts a space before texts. Strings of special tokens
count as plain text.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolens.llm.tables import lasting, slices, written

#: Distinct words whose tokens a Python worker remembers.
KNOWN_WORDS = 400_000
#: Pairs of ids whose counts are sent to the executors at once, 16 bytes each.
COUNTED_PAIRS = 2_000_000
#: Distinct pairs that a task counts before it passes them on.
COUNTING_PAIRS = 4_000_000

#: Neither tokenizer joins a space or line break with what stands before it, unless that is white space too.
_WORDS = re.compile(r"(?<=\S)(?=[ \n])")
_SPACES = re.compile(r"\s\s")
#: A word with one character of white space, at its start.
_PLAIN = re.compile(r"[ \n]\S+")


def _byte_values() -> dict[str, int]:
    """The bytes that the characters of byte-level tokens stand for: printable ones themselves, others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """Both tokenizers, the byte lengths of their tokens and the words that they have encoded."""

    def __init__(self, tokenizer_json: str, model: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(tokenizer_json), sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a.encode_special_tokens = True
        values, size = _byte_values(), self.a.get_vocab_size()
        self.bytes_a = [b"" for _ in range(size)]
        for token, i in self.a.get_vocab().items():
            self.bytes_a[i] = bytes(values.get(c, 0) for c in token)
        self.bytes_b = []
        for i in range(self.b.get_piece_size()):
            piece = self.b.id_to_piece(i)
            self.bytes_b.append(bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode())
        self.length_a, self.length_b = (np.array([len(x) for x in known], np.int64) for known in (self.bytes_a, self.bytes_b))
        self.spaced_a, self.spaced_b = (np.array([x[:1] in (b" ", b"\n") for x in known]) for known in (self.bytes_a, self.bytes_b))
        #: Decimal digits of each id, after zero bytes, and room for a mark.
        size = max(len(self.bytes_a), len(self.bytes_b))
        self.digits = np.array([list(str(i).encode().rjust(len(str(size)), b"\0")) + [0] for i in range(size)], np.uint8)
        self.shown = (self.digits > 0).sum(axis=1) + 1
        if any(re.search(rb"[^ \n][ \n]", x) for x in self.bytes_b):
            raise ValueError("the second tokenizer joins words")
        self.first_a, self.first_b = len(self.a.encode(" a").ids), len(self.b.encode("a"))
        #: Ids of both tokenizers for a word with the white space before it, which is a space if the key has none; None if their bytes differ from it.
        self.known: dict[str, tuple[bytes, bytes] | None] = {}

    def learn(self, keys: list[str]) -> None:
        """Encode new words, many plain ones at once."""
        words = {key: key if key[:1].isspace() else " " + key for key in keys}
        plain = [key for key, word in words.items() if _PLAIN.fullmatch(word)]
        for at in range(0, len(plain), 256):
            part = plain[at : at + 256]
            for a, b in self._encoded(["".join([words[key] for key in part])]):
                starts = [[*(4 * np.flatnonzero(spaced[np.frombuffer(ids, "<u4")])).tolist(), len(ids)] for ids, spaced in ((a, self.spaced_a), (b, self.spaced_b))]
                if len(starts[0]) == len(starts[1]) == len(part) + 1:
                    self.known.update((key, (a[i:j], b[k:m])) for key, i, j, k, m in zip(part, starts[0], starts[0][1:], starts[1], starts[1][1:]))
        apart = [key for key in words if key not in self.known]
        self.known.update(zip(apart, [x if x[0] else None for x in self._encoded([words[key] for key in apart])]))

    def _encoded(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """Ids of both tokenizers, after a first word that is left out again; none if the tokens' bytes differ from the text."""
        out, first = [], "a"
        both = zip(texts, self.a.encode_batch_fast([" " + first + t for t in texts], add_special_tokens=False), self.b.encode([first + t for t in texts], num_threads=1))
        for text, a, b in both:
            a, b = a.ids[self.first_a :], b[self.first_b :]
            same = b"".join([self.bytes_a[i] for i in a]) == text.encode() == b"".join([self.bytes_b[i] for i in b])
            out.append((array("I", a).tobytes(), array("I", b).tobytes()) if same else (b"", b""))
        return out

    def encode(self, texts: list[str]) -> list[tuple[bytes, bytes] | None]:
        """Ids of both tokenizers for each text; None for texts that are empty or that a tokenizer changes."""
        if len(self.known) > KNOWN_WORDS:
            # Words learned early are the frequent ones.
            for word in list(self.known)[KNOWN_WORDS // 2 :]:
                del self.known[word]
        split = [_WORDS.split(" " + t) if _SPACES.search(" " + t) else t.replace("\n", " \n").split(" ") for t in texts]
        new = {w for words in split for w in words}.difference(self.known)
        if new:
            self.learn(list(new))
        out = []
        for text, words in zip(texts, split):
            found = list(map(self.known.__getitem__, words))
            out.append((b"".join([x[0] for x in found]), b"".join([x[1] for x in found])) if text and None not in found else None)
        return out


def tokenizer_pair(tokenizer_json: str, model: bytes) -> TokenizerPair:
    """The pair of two files' contents; a worker keeps it, with its words, from task to task."""
    key = hashlib.sha256(tokenizer_json.encode()).hexdigest(), hashlib.sha256(model).digest()
    known = lasting("tokenizer pairs")
    if key not in known:
        known[key] = TokenizerPair(tokenizer_json, model)
    return known[key]


def _near_middle(low: np.ndarray, high: np.ndarray, near: int, far: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions at a distance of ``near`` to ``far`` (exclusive) from the middle of each interval, and whose they are."""
    middle = (low + high) // 2
    first = np.concatenate([np.maximum(low, middle - far + 1), np.maximum(low, middle + near)])
    stop = np.concatenate([np.minimum(high, middle - near + 1), np.minimum(high, middle + far)])
    sizes = np.maximum(0, stop - first)
    owner = np.repeat(np.arange(2 * len(low)), sizes)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[owner]
    return place, owner % len(low)


def shared_cuts(ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Positions in ``ends_a`` whose byte ends a token in ``ends_b`` too, sorted.

    ``starts`` and ``stops`` hold intervals of ``ends_a`` to divide, one for each
    text. All intervals are divided at once: each looks at its middle first and
    then at twice the distance again and again, until it has a shared end.
    """
    cuts, low, high = [np.empty(0, np.int64)], starts, stops
    last = len(ends_b) - 1

    def shared(place: np.ndarray) -> np.ndarray:
        value = ends_a[place]
        return ends_b[np.minimum(np.searchsorted(ends_b, value), last)] == value

    while len(low):
        cut = (low + high) // 2
        open_ = np.flatnonzero(~shared(cut))
        cut[open_] = -1
        near = 1
        while len(open_ := open_[(cut[open_] < 0) & (high[open_] - low[open_] >= 2 * near)]):
            place, owner = _near_middle(low[open_], high[open_], near, 2 * near)
            found = shared(place)
            cut[open_[owner[found]]] = place[found]
            near *= 2
        low, high, cut = low[cut >= 0], high[cut >= 0], cut[cut >= 0]
        cuts.append(cut)
        # Both halves stay side by side, so that the next search goes through the bytes in order.
        low, high = np.stack([low, cut + 1], axis=1).ravel(), np.stack([cut, high], axis=1).ravel()
        low, high = low[high > low], high[high > low]
    return np.sort(np.concatenate(cuts))


class Aligned(NamedTuple):
    """Tokens of several texts in a row. Arrays of token numbers count from the first text's first token."""

    a: np.ndarray  # ids
    b: np.ndarray
    n_a: np.ndarray  # tokens of each text
    n_b: np.ndarray
    cuts_a: np.ndarray  # last token of each group
    cuts_b: np.ndarray
    ends_a: np.ndarray  # byte at which each token ends
    ends_b: np.ndarray


def align(texts: list[str], pair: TokenizerPair) -> Aligned:
    """Encode texts twice and cut their tokens into groups."""
    found = [x or (b"", b"") for x in pair.encode(texts)]
    a, b = (np.frombuffer(b"".join([x[i] for x in found]), "<u4").astype(np.int64) for i in (0, 1))
    n_a, n_b = (np.array([len(x[i]) // 4 for x in found], np.int64) for i in (0, 1))
    ends_a, ends_b = np.cumsum(pair.length_a[a]), np.cumsum(pair.length_b[b])
    stops = np.cumsum(n_a)
    last = stops[n_a > 0] - 1
    # The end of a text is shared anyway.
    inner = shared_cuts(ends_a, ends_b, (stops - n_a)[n_a > 1], stops[n_a > 1] - 1)
    cuts_a = np.sort(np.concatenate([inner, last]))
    return Aligned(a, b, n_a, n_b, cuts_a, np.searchsorted(ends_b, ends_a[cuts_a]), ends_a, ends_b)


def links(t: Aligned) -> tuple[np.ndarray, np.ndarray]:
    """Token numbers of all pairs that overlap, in no order.

    Two overlapping tokens have one stretch in common, which ends where one of
    them ends. So each end stands for one pair, and a shared end for one only.
    """
    alone = np.ones(len(t.b), bool)
    alone[t.cuts_b] = False
    b = np.flatnonzero(alone)
    return np.concatenate([np.arange(len(t.a)), np.searchsorted(t.ends_a, t.ends_b[b])]), np.concatenate([np.searchsorted(t.ends_b, t.ends_a), b])


def written_groups(t: Aligned, pair: TokenizerPair) -> list[bytes]:
    """For each text its groups as ``a1,a2|b1;a3|b2,b3``."""
    size_a, size_b = np.diff(t.cuts_a, prepend=-1), np.diff(t.cuts_b, prepend=-1)
    # A group's first ids follow all groups before it, its second ids follow the first.
    place_a = np.arange(len(t.a)) + np.repeat(t.cuts_b + 1 - size_b, size_a)
    place_b = np.arange(len(t.b)) + np.repeat(t.cuts_a + 1, size_b)
    ids, mark = np.empty(len(t.a) + len(t.b), np.int64), np.full(len(t.a) + len(t.b), ord(","), np.uint8)
    ids[place_a], ids[place_b] = t.a, t.b
    mark[place_a[t.cuts_a]], mark[place_b[t.cuts_b]] = ord("|"), ord(";")
    shown = pair.digits[ids]
    shown[:, -1] = mark
    shown = shown.tobytes().translate(None, b"\0")
    stops, lengths = np.cumsum(t.n_a + t.n_b), np.concatenate([[0], np.cumsum(pair.shown[ids])])
    return [shown[low : high - 1] if high > low else b"" for low, high in zip(lengths[stops - t.n_a - t.n_b].tolist(), lengths[stops].tolist())]


def _rows(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def token_groups(docs: DataFrame, tokenizer_json: str, model: bytes) -> DataFrame:
    """``doc_id`` and ``groups`` of every whole text: an array of ``a`` and ``b``, the ids of both tokenizers.

    The array is empty for null and empty texts, and for those that a tokenizer
    changes. One row for each input row; other columns are ignored.
    """
    def group(batches: Iterator) -> Iterator:
        import pyarrow as pa

        pair = tokenizer_pair(tokenizer_json, model)
        for batch in slices(batches, 64):
            t = align(batch.column(1).to_pylist(), pair)
            a, b = (pa.ListArray.from_arrays(pa.array(np.concatenate([[0], cuts + 1]), pa.int32()), pa.array(ids, pa.int32())) for cuts, ids in ((t.cuts_a, t.a), (t.cuts_b, t.b)))
            of_text = np.searchsorted(t.cuts_a, np.concatenate([[0], np.cumsum(t.n_a)]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(of_text, pa.int32()), pa.StructArray.from_arrays([a, b], ["a", "b"]))], ["doc_id", "groups"])

    return _rows(docs).mapInArrow(group, "doc_id long, groups array<struct<a: array<int>, b: array<int>>>")


def _encoded(docs: DataFrame, tokenizer_json: str, model: bytes) -> DataFrame:
    """Each text's numbers of tokens, groups and links, its groups' digest, and its distinct pairs of ids with their links."""
    def encode(batches: Iterator) -> Iterator:
        import pyarrow as pa

        pair = tokenizer_pair(tokenizer_json, model)
        for batch in slices(batches, 64):
            t = align(batch.column(1).to_pylist(), pair)
            a, b = links(t)
            text = np.repeat(np.arange(len(t.n_a)), t.n_a)[a]
            # Texts of one batch are few, so text and pair fit into one number.
            keys, times = np.unique((text << 48) | (t.a[a] * len(pair.length_b) + t.b[b]), return_counts=True)
            stops = np.searchsorted(keys, np.arange(1, len(t.n_a) + 1) << 48)
            keys, times = (keys & ((1 << 48) - 1)).astype("<i8"), times.astype("<u4")
            cut = list(zip(np.concatenate([[0], stops[:-1]]), stops))
            n_groups = np.diff(np.searchsorted(t.cuts_a, np.concatenate([[0], np.cumsum(t.n_a)])))
            digests = [hashlib.sha256(g).hexdigest() if g else "" for g in written_groups(t, pair)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(t.n_a), pa.array(t.n_b), pa.array(n_groups), pa.array(t.n_a + t.n_b - n_groups), pa.array(digests),
                 # Neighbours in sorted order are near each other, so their distances compress well.
                 pa.array([np.diff(keys[i:j], prepend=0).astype("<i8").tobytes() for i, j in cut], pa.binary()), pa.array([times[i:j].tobytes() for i, j in cut], pa.binary())],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary"
    return _rows(docs).mapInArrow(encode, schema)


def _unpacked(batch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs and times of a batch of texts in a row, and each text's number of pairs."""
    steps = [np.frombuffer(x, "<i8") for x in batch.column("pairs").to_pylist()]
    pairs = np.concatenate([np.cumsum(x) for x in steps]) if steps else np.empty(0, np.int64)
    return pairs, np.frombuffer(b"".join(batch.column("times").to_pylist()), "<u4").astype(np.int64), np.array([len(x) for x in steps])


def _pair_counts(encoded: DataFrame, size_b: int) -> DataFrame:
    """``pair``, its id ``b`` and ``n``, its links in all texts."""
    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa

        def merged(parts):
            pairs, where = np.unique(np.concatenate([p for p, _ in parts]), return_inverse=True)
            total = np.zeros(len(pairs), np.int64)
            np.add.at(total, where, np.concatenate([n for _, n in parts]))
            return pairs, total

        def sent(part):
            for at in range(0, len(part[0]), 1 << 16):
                yield pa.RecordBatch.from_arrays([pa.array(x[at : at + (1 << 16)]) for x in part], ["pair", "n"])

        parts, size, known = [], 0, 0
        for batch in slices(batches, 256):
            pairs, times, _ = _unpacked(batch)
            parts.append((pairs, times))
            size += len(pairs)
            if size > known + COUNTING_PAIRS // 2:
                parts = [merged(parts)]
                size = known = len(parts[0][0])
                if size > COUNTING_PAIRS:
                    yield from sent(parts[0])
                    parts, size, known = [], 0, 0
        if parts:
            yield from sent(merged(parts))

    counted = encoded.select("pairs", "times").mapInArrow(count, "pair long, n long")
    return counted.groupBy("pair").agg(F.sum("n").alias("n")).withColumn("b", (F.col("pair") % size_b).cast("int"))


def link_statistics(docs: DataFrame, tokenizer_json: str, model: bytes) -> DataFrame:
    """How well both tokenizers agree on every whole text.

    ``doc_id``; ``n_a`` and ``n_b``: tokens; ``n_groups``; ``n_links``: pairs of
    tokens that overlap; ``n_best``: links whose pair of ids is the most frequent
    of all texts for its second id; ``count_sum``: the links in all texts of each
    link's pair, summed up; ``groups_sha256``: a digest of the groups.

    Texts without groups (see ``token_groups``) have zeros and an empty digest.
    One row for each input row, repeated ones too; an empty table gives none.
    """
    import sentencepiece

    spark = docs.sparkSession
    size_b = sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
    encoded = written(_encoded(docs, tokenizer_json, model).withColumn("row", F.monotonically_increasing_id()), "encoded-twice")
    counts = written(_pair_counts(encoded, size_b), "pair-counts")
    # One number for each id of the second vocabulary.
    best = np.zeros(size_b, np.int64)
    for r in counts.groupBy("b").agg(F.max("n").alias("n")).collect():
        best[r.b] = r.n
    blocks = max(1, -(-counts.count() // COUNTED_PAIRS))

    def summed(block: int) -> DataFrame:
        part = counts.where(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == block).select("pair", "n").toArrow()
        pairs, n = (part.column(c).to_numpy() for c in ("pair", "n"))
        order = np.argsort(pairs)
        shared = spark.sparkContext.broadcast((pairs[order], n[order], n[order] == best[pairs[order] % size_b]))

        def look_up(batches: Iterator) -> Iterator:
            import pyarrow as pa

            pairs, n, is_best = shared.value
            for batch in slices(batches, 256):
                found, times, sizes = _unpacked(batch)
                at = np.minimum(np.searchsorted(pairs, found), max(0, len(pairs) - 1))
                times = np.where(pairs[at] == found, times, 0) if len(pairs) else np.zeros(0, np.int64)
                stops = np.cumsum(sizes)
                totals = [np.concatenate([[0], np.cumsum(x)]) for x in (times * is_best[at], times * n[at])]
                yield pa.RecordBatch.from_arrays([batch.column("row"), *[pa.array(t[stops] - t[stops - sizes]) for t in totals]], ["row", "n_best", "count_sum"])

        return encoded.select("row", "pairs", "times").mapInArrow(look_up, "row long, n_best long, count_sum long")

    sums = summed(0)
    for block in range(1, blocks):
        sums = sums.union(summed(block))
    totals = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return encoded.join(totals, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
