"""Removing passages that documents share, by content-defined chunks of lines.

Copies of a text often break its lines elsewhere, so texts are first wrapped anew into
short lines, which end after words that a hash chooses. A rolling hash over the hashes of neighbouring lines ends a chunk wherever
it is smaller than just before and after, so a passage is cut alike wherever it
stands. Chunks that occur several times in the corpus are compared with the text of
their first document and grow into the lines around them as far as both texts agree.
What then has enough words is removed everywhere but in the first document.

Places to cut are found first and joined to the texts at the end, so that no second
copy of the texts is stored.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolens.llm.tables import slices, written

#: Words from which repeated text is a passage.
LEAST_WORDS = 20
#: Words in a row that must agree with one place. Common phrases that happen to follow each other have fewer.
SURE_WORDS = 10
#: Chunks on each side into which one can grow. Near its ends a passage may be cut once more in one text than in another.
CONTEXT = 2
#: The filter for repeated chunks has at most 2 ** FILTER_BITS bits (32 MB). A full one lets more other chunks pass to the join.
FILTER_BITS = 28
#: White space that separates words.
SPACE = b" \t\n\v\f\r"
_BASE, _MIX = 0x9E37_79B9_7F4A_7C15, 0xD6E8_FEB8_6659_FD93
_BLOCK = 1 << 17
_WORD = re.compile(rb"\S+")


class Chunks(NamedTuple):
    """Chunks of several texts in order: the number of their text, their first and last byte and their hash."""

    text: object
    start: object
    end: object
    hash: object


def range_hashes(values, starts, ends):
    """64-bit hashes of ``values[start:end]`` for ascending ranges; equal ranges have equal hashes wherever they stand."""
    import numpy as np

    found, at, powers = np.empty(len(starts), np.uint64), 0, np.empty(0, np.uint64)
    while at < len(starts):
        stop = max(at + 1, int(np.searchsorted(starts, starts[at] + _BLOCK)))
        low, high = int(starts[at]), int(ends[stop - 1])
        if high - low > len(powers):
            size = max(high - low, min(2 * _BLOCK, int(ends[-1]) - low))
            powers = np.cumprod(np.full(size, _BASE, np.uint64))
            inverse = np.cumprod(np.full(size, pow(_BASE, -1, 1 << 64), np.uint64))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((values[low:high].astype(np.uint64) + np.uint64(1)) * powers[: high - low], out=sums[1:])
        first = starts[at:stop] - low
        found[at:stop] = (sums[ends[at:stop] - low] - sums[first]) * inverse[first]
        at = stop
    for shift in (32, 29):
        found = (found ^ (found >> np.uint64(shift))) * np.uint64(_MIX)
    return found ^ (found >> np.uint64(32))


def chunks_of(data, offsets) -> Chunks:
    """Cut texts into chunks; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``. Texts without words have none."""
    import numpy as np

    is_space = np.zeros(256, bool)
    is_space[list(SPACE)] = True
    space = is_space[data]
    first, last = ~space, ~space
    first[1:] &= space[:-1]
    last[:-1] &= space[1:]
    filled = offsets[1:] > offsets[:-1]
    for edge, ends in ((offsets[:-1][filled], first), (offsets[1:][filled] - 1, last)):
        ends[edge] = ~space[edge]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    if not len(starts):
        return Chunks(*[np.empty(0, np.int64)] * 3, np.empty(0, np.uint64))
    text = np.searchsorted(offsets, starts, side="right") - 1

    words = range_hashes(data, starts, ends)
    closes = words >> np.uint64(63) == 1
    closes[:-1] |= text[1:] != text[:-1]
    closes[-1] = True
    line_ends = np.flatnonzero(closes) + 1
    line_starts = np.append(0, line_ends[:-1])

    lines, text = range_hashes(words, line_starts, line_ends), text[line_starts]
    opens = np.append(True, text[1:] != text[:-1])
    rolling = lines.copy()
    rolling[1:] += lines[:-1] * np.uint64(_BASE)
    rolling[opens] = np.iinfo(np.uint64).max
    cut = np.append(opens[1:], True)
    cut[1:-1] |= (rolling[1:-1] < rolling[:-2]) & (rolling[1:-1] < rolling[2:])
    chunk_ends = np.flatnonzero(cut) + 1
    chunk_starts = np.append(0, chunk_ends[:-1])
    return Chunks(text[chunk_starts], starts[line_starts[chunk_starts]], ends[line_ends[chunk_ends - 1] - 1], range_hashes(lines, chunk_starts, chunk_ends))


def _buffers(column):
    """The bytes of a binary Arrow column and where each value starts."""
    import numpy as np
    import pyarrow as pa

    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def _repeated_filter(wanted: DataFrame) -> Callable:
    """A test for arrays of chunk hashes: true for all in ``wanted`` and few others, so that most chunks needn't be joined."""
    import numpy as np

    number = wanted.agg(F.sum(F.size("hashes"))).first()[0] or 0
    size = min(FILTER_BITS, max(15, (16 * number).bit_length()))
    places = wanted.select(F.explode("hashes").alias("hash")).select((F.shiftrightunsigned("hash", 64 - size) + 1).alias("place"))
    parts = places.select(F.bitmap_bucket_number("place").alias("part"), F.bitmap_bit_position("place").alias("bit")).repartition("part")
    bits = np.zeros((1 << size - 15, 4096), np.uint8)
    for part, found in parts.groupBy("part").agg(F.bitmap_construct_agg("bit")).toLocalIterator():
        bits[part - 1] = np.frombuffer(found, np.uint8)
    shared = wanted.sparkSession.sparkContext.broadcast(bits.reshape(-1))

    def passes(hashes):
        place = hashes >> np.uint64(64 - size)
        return shared.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1

    return passes


def _occurrences(docs: DataFrame, passes: Callable | None = None) -> DataFrame:
    """Each document's different chunks, or those whose hash ``passes``, and how often it has them."""

    def scan(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in slices(batches):
            chunks = chunks_of(*_buffers(batch.column(1)))
            text, hashes = chunks.text, chunks.hash
            if passes:
                text, hashes = (c[passes(chunks.hash)] for c in (text, hashes))
            ids = batch.column(0).to_numpy()
            _, at, n = np.unique(hashes + text.astype(np.uint64) * np.uint64(_MIX), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids[text[at]], hashes[at].view(np.int64), n.astype(np.int32))], ["doc_id", "hash", "n"])

    return docs.mapInArrow(scan, "doc_id long, hash long, n int")


def _first_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The text of repeated chunks in their first document, near the ends of a run of them with the ``CONTEXT`` next chunks."""

    def scan(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        names = ["hash", "first", "at", "left", "own", "right"]
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
        for batch in slices(batches):
            data, offsets = _buffers(batch.column(1))
            chunks, text = chunks_of(data, offsets), data.tobytes()
            starts, ends, values = chunks.start.tolist(), chunks.end.tolist(), chunks.hash.view(np.int64)
            bounds = np.searchsorted(chunks.text, np.arange(batch.num_rows + 1)).tolist()
            rows = []
            for i, doc_id in enumerate(batch.column(0).to_pylist()):
                low, high = bounds[i], bounds[i + 1]
                hashes, at = np.unique(values[low:high], return_index=True)
                places = at[np.isin(hashes, batch.column(2)[i].values.to_numpy())] + low
                among = set(places.tolist())
                for k in among:
                    inner = [among.issuperset(side) for side in (range(max(k - CONTEXT - 1, low), k), range(k + 1, min(k + CONTEXT + 2, high)))]
                    left = None if inner[0] else text[starts[max(k - CONTEXT, low)] : starts[k]]
                    right = None if inner[1] else text[ends[k] : ends[min(k + CONTEXT, high - 1)]]
                    rows.append((int(values[k]), doc_id, k - low, left, text[starts[k] : ends[k]], right))
            columns = list(zip(*rows)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)

    return docs.join(wanted, "doc_id").select("doc_id", "text", "hashes").mapInArrow(scan, "hash long, first long, at int, left binary, own binary, right binary")


def agreeing(text: bytes, at: int, context: bytes) -> int:
    """The end of the words that ``text`` has from ``at`` on and that ``context`` starts with too."""
    for here, there in zip(_WORD.finditer(text, at), context.split()):
        if here.group() != there:
            break
        at = here.end()
    return at


class First(NamedTuple):
    """The first place of a repeated chunk: its document, its number there, its text and what surrounds it.

    A side is null where the next chunks are repeated ones too.
    """

    doc_id: int
    at: int
    left: bytes | None
    own: bytes
    right: bytes | None


def shared_spans(text: bytes, places: list[tuple[int, int, int]], doc_id: int, known: dict[int, First]) -> list[tuple[int, int, set[int]]]:
    """Passages of a text that stand elsewhere before: start, end and the documents that keep them.

    ``places`` are the start, end and hash of the text's chunks.
    """
    # Chunks that follow each other here and in one earlier place: start, end, first and last of them.
    runs: list[tuple[int, int, First, First]] = []
    seen, previous = set(), None
    for low, high, value in places:
        first, own = known.get(value), text[low:high]
        if first and first.doc_id == doc_id and value not in seen:
            seen.add(value)
            first = None
        if first and own != first.own and own.split() != first.own.split():
            first = None
        if first and previous and (first.doc_id, first.at) == (previous.doc_id, previous.at + 1):
            runs[-1] = (runs[-1][0], high, runs[-1][2], first)
        elif first:
            runs.append((low, high, first, first))
        previous = first

    spans: list[tuple[int, int, set[int]]] = []
    backwards = text[::-1] if runs else b""
    for low, high, first, last in runs:
        high = agreeing(text, high, last.right or b"")
        low = len(text) - agreeing(backwards, len(text) - low, (first.left or b"")[::-1])
        if len(text[low:high].split()) < SURE_WORDS:
            continue
        sources = {first.doc_id}
        while spans and low < spans[-1][1]:
            start, end, more = spans.pop()
            low, high, sources = min(start, low), max(end, high), sources | more
        spans.append((low, high, sources))
    return [span for span in spans if len(text[span[0] : span[1]].split()) >= LEAST_WORDS]


def _cuts(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """For each text with repeated passages its hash, the parts to keep, the number of characters to remove and the documents that keep those."""

    def scan(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        part = pa.struct([("start", pa.int32()), ("size", pa.int32())])
        kinds = [pa.int64(), pa.int64(), pa.list_(part), pa.int64(), pa.list_(pa.int64())]
        for batch in slices(batches):
            data, offsets = _buffers(batch.column(1))
            texts, lists, versions = batch.column(1).to_pylist(), batch.column(2), batch.column(3).to_pylist()
            firsts = lists.flatten()
            hashes, *fields = (firsts.field(name).to_pylist() for name in ("hash", "first", "at", "left", "own", "right"))
            known = list(zip(hashes, map(First, *fields)))
            sizes = np.cumsum([0, *lists.value_lengths().to_pylist()]).tolist()
            chunks = chunks_of(data, offsets)
            bounds = np.searchsorted(chunks.text, np.arange(batch.num_rows + 1)).tolist()
            rows = []
            for i, doc_id in enumerate(batch.column(0).to_pylist()):
                text, own = texts[i], slice(bounds[i], bounds[i + 1])
                places = zip((chunks.start[own] - offsets[i]).tolist(), (chunks.end[own] - offsets[i]).tolist(), chunks.hash[own].view(np.int64).tolist())
                kept, last, removed, sources = [], 0, 0, set()
                for low, high, found in shared_spans(text, list(places), doc_id, dict(known[sizes[i] : sizes[i + 1]])):
                    kept.append((last + 1, low - last))
                    removed += len(text[low:high].decode("utf-8", "replace"))
                    sources |= found
                    last = high
                if kept:
                    kept.append((last + 1, len(text) - last))
                    rows.append((doc_id, versions[i], [{"start": start, "size": size} for start, size in kept], removed, list(sources)))
            columns = list(zip(*rows)) or [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], ["doc_id", "version", "kept", "removed", "sources"])

    joined = docs.join(marks, "doc_id").select("doc_id", "text", "known", F.xxhash64("text").alias("version"))
    return joined.mapInArrow(scan, "doc_id long, version long, kept array<struct<start int, size int>>, removed long, sources array<long>")


def _cut(docs: DataFrame, cuts: DataFrame) -> DataFrame:
    """Every document without its repeated passages, and whether it shares one."""
    # A row for the text that is cut and one for each document that keeps a passage of it.
    own = F.struct("doc_id", F.struct("version", "kept", "removed").alias("cut"))
    keeping = F.transform("sources", lambda s: F.struct(s.alias("doc_id"), F.lit(None).cast(cuts.select(own["cut"]).schema[0].dataType).alias("cut")))
    changes = cuts.select(F.inline(F.concat(F.array(own), keeping)))
    changes = changes.groupBy("doc_id").agg(F.collect_set("cut").alias("cuts"), F.max(F.col("cut").isNull()).alias("keeps"))
    # Rows that repeat an id can have different texts.
    cut = F.get(F.filter("cuts", lambda c: c["version"] == F.xxhash64("text")), F.lit(0))
    found = docs.join(changes, "doc_id", "left").select("doc_id", "text", "keeps", cut.alias("cut"))
    parts = F.transform("cut.kept", lambda k: F.substring("text", k["start"], k["size"]).cast("string"))
    return found.select(
        "doc_id",
        F.when(F.col("cut").isNull(), F.col("text").cast("string")).otherwise(F.array_join(parts, "")).alias("text"),
        F.coalesce("cut.removed", F.lit(0)).cast("long").alias("removed_chars"),
        (F.col("cut").isNotNull() | F.coalesce("keeps", F.lit(False))).alias("shares_passage"))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every document without the passages that an earlier document (by ``doc_id``) has too.

    Returns ``doc_id``, the remaining ``text``, ``removed_chars`` and
    ``shares_passage``, which is also true for the document that keeps a passage. One
    row per input row, none for an empty table; null texts count as empty. A passage
    repeated inside one document stays once; a run of one repeated word is never cut,
    so it counts as repeated only where an equal run stands before. Rows without ``doc_id`` are left
    unchanged, and rows that repeat an id count as one document.
    """
    # Spark drops a cast to the same type in some of the joins below, whose plans would then differ.
    doc_id = F.col("doc_id") if dict(docs.dtypes)["doc_id"] == "bigint" else F.col("doc_id").cast("long")
    rows = docs.select(doc_id, F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    # Three joins by doc_id follow. They read the same rows and columns, so Spark shuffles the texts only once.
    docs = rows.where("doc_id is not null")
    repeated = _occurrences(docs).groupBy("hash").agg(F.sum("n").alias("n"), F.min("doc_id").alias("doc_id")).where("n > 1")
    wanted = written(repeated.groupBy("doc_id").agg(F.collect_list("hash").alias("hashes")), "passages-wanted")
    first = _first_texts(docs, wanted)
    if docs.groupBy("doc_id").count().where("count > 1").limit(1).count():
        # Rows that repeat an id would each give the text of its chunks.
        first = first.dropDuplicates(["hash"])
    # A chunk that very many documents share is a large key; adaptive execution splits it in this join.
    later = _occurrences(docs, _repeated_filter(wanted)).join(first, "hash").where("doc_id != first or n > 1")
    marks = later.groupBy("doc_id").agg(F.collect_list(F.struct("hash", "first", "at", "left", "own", "right")).alias("known"))
    without_id = rows.where("doc_id is null").select("doc_id", F.col("text").cast("string").alias("text"), F.lit(0).cast("long").alias("removed_chars"), F.lit(False).alias("shares_passage"))
    return _cut(docs, _cuts(docs, marks)).unionByName(without_id)
