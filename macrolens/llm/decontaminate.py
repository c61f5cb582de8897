"""Benchmark passages in documents, verbatim or paraphrased.

1. Documents become arrays of word numbers, counting only the benchmark's words.
2. Benchmark passages are weighted by TF-IDF, with document frequencies over the
   whole corpus, and a randomised SVD in Spark tasks gives a latent space.
3. Every window of every document is placed in that space; passages with a high
   cosine are its candidates.
4. A candidate counts if the longest common subsequence with the document covers
   enough of the passage. Where much is reworded, the passage's end, which holds
   the answer, must be there too.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolens.llm.tables import slices, written

#: Benchmark passages that one search holds in memory; more are searched in several goes.
ITEMS_AT_ONCE = 2_000
DIMENSIONS, OVERSAMPLING, POWER_STEPS = 256, 16, 2
#: Words in a block; a window is two neighbouring blocks.
BLOCK = 16
#: Words in more than this share of documents don't help the search, unless a passage has few others.
COMMON, LEAST_WORDS = 0.05, 8
#: Weight of a word that every document has, so that a passage that all documents hold is found.
EVERYWHERE = 0.1
#: Cosine from which a passage is a candidate. Passages of fewer words than a window fill less of it, so theirs is lower.
COSINE = 0.45
#: Shares of a passage's words, in order, that make a copy, and a paraphrase if ``ANSWER`` of its last words are there.
COPY, PARAPHRASE, ANSWER, ANSWER_WORDS = 0.8, 0.6, 0.6, 5

_SPACED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words of a text, without ASCII punctuation."""
    return (text or "").lower().encode("utf-8", "replace").translate(_SPACED).split()


def common_length(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence; zeros match nothing. ``a`` is held as bits of one integer."""
    places: dict[int, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    places.pop(0, None)
    full = (1 << len(a)) - 1
    row = full
    for x in b:
        if hit := row & places.get(x, 0):
            row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def _numbered(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id`` and ``ids``: the number of every word of its text, 0 for words no passage has."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def scan(batches: Iterator) -> Iterator:
        from itertools import repeat

        import numpy as np
        import pyarrow as pa

        get = shared.value.get
        for batch in slices(batches):
            rows = []
            for text in batch.column(1).to_pylist():
                words = words_of(text)
                rows.append(np.fromiter(map(get, words, repeat(0)), np.int32, len(words)).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, "doc_id long, ids binary")


def document_frequencies(numbered: DataFrame, size: int):
    """For each word number, in how many documents it occurs; and the number of documents."""
    import numpy as np

    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa

        total = np.zeros(size, np.int64)
        for batch in batches:
            total[0] += batch.num_rows
            for raw in batch.column(0).to_pylist():
                present = np.zeros(size, bool)
                present[np.frombuffer(raw, np.int32)] = True
                total[1:] += present[1:]
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["word", "n"])

    found = numbered.select("ids").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    frequencies = np.zeros(size, np.int64)
    frequencies[found.word] = found.n
    return frequencies, int(frequencies[0])


def latent_space(passages: DataFrame, weights, dimensions: int = DIMENSIONS):
    """Word vectors of the latent space: a randomised SVD of the TF-IDF rows of ``passages`` (``ids``).

    Every step multiplies by the matrix and its transpose in Spark tasks. Another
    task adds up their results, so the driver gets one table with a row per word,
    however many tasks there are, and only orthogonalises it.
    """
    import numpy as np

    rank = min(dimensions + OVERSAMPLING, len(weights))
    basis = np.random.default_rng(5).normal(size=(len(weights), rank)).astype(np.float32)
    shape, sc = basis.shape, passages.sparkSession.sparkContext

    def add(batches: Iterator) -> Iterator:
        import pyarrow as pa

        total = np.zeros(shape, np.float32)
        # In a fixed order, so that rounding is the same in every run.
        for _, words, sums in sorted(part for batch in batches for part in zip(*(c.to_pylist() for c in batch.columns))):
            total[np.frombuffer(words, np.int64)] += np.frombuffer(sums, np.float32).reshape(-1, shape[1])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    for _ in range(POWER_STEPS + 1):
        shared = sc.broadcast((weights, np.linalg.qr(basis)[0].astype(np.float32)))

        def multiply(batches: Iterator, shared=shared) -> Iterator:
            import pyarrow as pa
            from pyspark import TaskContext

            weights, basis = shared.value
            total = np.zeros_like(basis)
            for batch in batches:
                for raw in batch.column(0).to_pylist():
                    words, times = np.unique(np.frombuffer(raw, np.int32), return_counts=True)
                    row = weights[words] * times
                    if norm := float(np.linalg.norm(row)):
                        row /= norm
                        total[words] += np.outer(row, row @ basis[words])
            used = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([used.tobytes()], pa.binary()), pa.array([total[used].tobytes()], pa.binary())],
                ["part", "words", "sums"])

        parts = passages.select("ids").coalesce(8).mapInArrow(multiply, "part int, words binary, sums binary")
        basis = np.frombuffer(parts.repartition(1).mapInArrow(add, "total binary").collect()[0].total, np.float32).reshape(shape)
        shared.destroy()
    left, _, _ = np.linalg.svd(basis, full_matrices=False)
    return (left[:, :dimensions] * weights[:, None]).astype(np.float32)


def _search(numbered: DataFrame, items: list[tuple], vectors) -> DataFrame:
    """Passages found in the numbered documents."""
    import numpy as np

    def unit(rows):
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)

    places = unit(np.stack([vectors[ids].sum(axis=0) for _, ids in items]))
    indexed = np.any(vectors != 0, axis=1)
    least = np.array([COSINE * min(1.0, len(ids) / (2 * BLOCK)) ** 0.5 for _, ids in items], np.float32)
    shared = numbered.sparkSession.sparkContext.broadcast((items, vectors, places, indexed, least))

    def verify(ids, window: int, words: list[int]) -> tuple[float, float]:
        """Shares of the passage, and of its end, that stand in order around a window."""
        low = max(0, window * BLOCK - len(words))
        near = ids[low : (window + 2) * BLOCK + len(words)]
        near = near[near > 0].tolist()
        # Words that don't occur here can't be common, which rules out most candidates without comparing them in order.
        if sum(map(set(near).__contains__, words)) < PARAPHRASE * len(words):
            return 0.0, 0.0
        share = common_length(words, near) / len(words)
        end = words[-ANSWER_WORDS:]
        return share, common_length(end, near) / len(end) if PARAPHRASE <= share < COPY else share

    def scan(batches: Iterator) -> Iterator:
        import pyarrow as pa

        items, vectors, places, indexed, least = shared.value
        lists = [ids.tolist() for _, ids in items]
        for batch in batches:
            out = []
            for doc_id, raw in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.frombuffer(raw, np.int32)
                at = np.flatnonzero(indexed[ids])
                if len(at) < 2:
                    continue
                blocks, starts, counts = np.unique(at // BLOCK, return_index=True, return_counts=True)
                sums = np.add.reduceat(vectors[ids[at]], starts)
                # A window is a block and the next one, if that has indexed words as well.
                paired = np.r_[blocks[1:] == blocks[:-1] + 1, False]
                counts = counts + np.where(paired, np.r_[counts[1:], 0], 0)
                windows = sums + np.where(paired[:, None], np.r_[sums[1:], sums[:1]], 0)
                likely = np.flatnonzero(counts >= 2)
                best: dict[int, tuple] = {}
                for part in range(0, len(likely), 4096):
                    rows = likely[part : part + 4096]
                    cosines = unit(windows[rows]) @ places.T
                    for row, item in zip(*np.nonzero(cosines >= least)):
                        if item in best and best[item][1] >= COPY:
                            continue
                        share, end = verify(ids, int(blocks[rows[row]]), lists[item])
                        if share >= PARAPHRASE and end >= ANSWER and share > best.get(item, (0, 0))[1]:
                            best[item] = (float(cosines[row, item]), share, int(blocks[rows[row]]) * BLOCK)
                out += [(doc_id, items[item][0], *found) for item, found in best.items()]
            columns = list(zip(*out)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64()))],
                ["doc_id", "item_id", "cosine", "common_share", "near_word"])

    return numbered.mapInArrow(scan, "doc_id long, item_id long, cosine double, common_share double, near_word long")


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage.

    ``benchmark`` has ``item_id`` and ``text``. Returns ``doc_id``, ``item_id``,
    ``cosine`` in the latent space, ``common_share`` (of the passage's words, in
    order) and ``near_word`` (where the matching window starts), one row for each
    document and passage; repeated documents give repeated rows. Null and empty
    texts hold nothing, and passages of fewer than ``LEAST_WORDS`` words are not
    searched, as such word sequences occur by chance. An empty benchmark or
    corpus gives no rows.
    """
    import numpy as np

    goes = max(1, -(-benchmark.count() // ITEMS_AT_ONCE))
    found = None
    for go in range(goes):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(goes)) == go).select(F.col("item_id").cast("long"), "text").distinct()
        texts = sorted(((r.item_id, words_of(r.text)) for r in part.collect()), key=repr)
        texts = [(item, words) for item, words in texts if len(words) >= LEAST_WORDS]
        numbers = {word: i + 1 for i, word in enumerate(sorted({word for _, words in texts for word in words}))}
        items = [(item, np.array([numbers[w] for w in words], np.int32)) for item, words in texts]
        numbered = written(_numbered(docs, numbers), "benchmark-words")
        frequencies, n = document_frequencies(numbered, len(numbers) + 1)
        weights = (EVERYWHERE + np.log((1 + n) / (1 + frequencies))).astype(np.float32)
        useful = frequencies <= COMMON * n
        for _, ids in items:
            rarest = np.unique(ids)
            useful[rarest[np.argsort(frequencies[rarest], kind="stable")[:LEAST_WORDS]]] = True
        weights[~useful] = 0
        weights[0] = 0
        if not items:
            hits = numbered.where("false").selectExpr("doc_id", "doc_id as item_id", "0D as cosine", "0D as common_share", "doc_id as near_word")
        else:
            passages = docs.sparkSession.createDataFrame([(bytearray(ids.tobytes()),) for _, ids in items], "ids binary")
            hits = _search(numbered, items, latent_space(passages, weights))
        found = hits if found is None else found.unionByName(hits)
    return found
