"""Text quality by a factorisation machine.

A document is described by hashed words, statistics of its structure and its
length, all as sparse features. The model adds a weight for each feature and the
inner product of the factors of each pair; the sum over pairs equals half of
(square of the sum minus sum of the squares) per factor, so a document is scored
in time linear in its features.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolens.llm.tables import written

WORD_BUCKETS = 1 << 15
FACTORS = 8
#: Most labelled documents that a model is fitted on, each with all its features.
TRAIN_DOCS = 6_000
EPOCHS, RATE, PENALTY = 12, 0.1, 1e-4
ACCEPTED = 0.7

#: Characters whose share of a text says something about its structure.
GROUPS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "stop": b".,;:", "mark": b"!?", "bar": b"|",
    "bracket": b"()[]{}<>", "sign": b"#$%&*+=@^_~\\/", "quote": b"\"'`", "dash": b"-", "line": b"\n", "space": b" \t",
}
LEVELS = 16
STATISTICS = [*GROUPS, "wide", "length", "word_length", "new_words", "new_lines", "longest_word"]


def features(text: str | None):
    """Feature numbers and values of one whole text; null counts as empty."""
    import zlib
    from math import log2

    import numpy as np

    raw = (text or "").encode("utf-8", "replace")
    words, lines = raw.split(), raw.split(b"\n")
    distinct = set(words)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    size = max(1, len(raw))
    shares = [int(counts[list(group)].sum()) / size for group in GROUPS.values()] + [int(counts[128:].sum()) / size]
    # Shares are told apart by powers of two of a thousandth, so rare characters count.
    levels = [int(log2(1 + 1000 * x) * 1.5) for x in shares]
    levels += [int(log2(size)), int(4 * log2(max(1.0, (size - len(words)) / max(1, len(words))))), int(15 * len(distinct) / max(1, len(words))),
               int(15 * len(set(lines)) / len(lines)), int(log2(1 + max(map(len, distinct), default=0)) * 2)]
    own = WORD_BUCKETS + np.arange(len(levels)) * LEVELS + np.clip(levels, 0, LEVELS - 1)
    hashed = np.fromiter(map(zlib.crc32, distinct), np.int64, len(distinct)) % WORD_BUCKETS
    values = np.concatenate([np.full(len(own), 1.0, np.float32), np.full(len(hashed), 1 / max(1, len(hashed)) ** 0.5, np.float32)])
    return np.concatenate([own, hashed]), values


class FactorisationMachine:
    """Logistic factorisation machine over sparse rows, fitted by AdaGrad."""

    def __init__(self, n_features: int, prior: float, seed: int = 7):
        import numpy as np

        self.bias = float(np.log(prior / (1 - prior)))
        # The first column holds the single weights, the others the factors.
        self.table = np.zeros((n_features, 1 + FACTORS), np.float32)
        self.table[:, 1:] = np.random.default_rng(seed).normal(0, 0.02, (n_features, FACTORS))

    def _sums(self, index, value, starts):
        import numpy as np

        scaled = self.table[index] * value[:, None]
        sums = np.add.reduceat(scaled, starts)
        squares = np.add.reduceat(scaled[:, 1:] ** 2, starts)
        return sums, self.bias + sums[:, 0] + 0.5 * (sums[:, 1:] ** 2 - squares).sum(axis=1)

    def score(self, index, value, starts):
        """Probabilities of label 1; ``starts`` says where each row's features begin."""
        import numpy as np

        return 1 / (1 + np.exp(-np.clip(self._sums(index, value, starts)[1].astype(np.float64), -30, 30)))

    def fit(self, rows: list, labels) -> None:
        import numpy as np

        rng, seen = np.random.default_rng(1), np.full_like(self.table, 1e-2)
        for _ in range(EPOCHS):
            order = rng.permutation(len(rows))
            for at in range(0, len(order), 64):
                batch = order[at : at + 64]
                index, value = (np.concatenate([rows[i][k] for i in batch]) for k in (0, 1))
                lengths = np.array([len(rows[i][0]) for i in batch])
                starts = np.r_[0, np.cumsum(lengths)[:-1]]
                sums, raw = self._sums(index, value, starts)
                error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[batch]).astype(np.float32)
                row = np.repeat(np.arange(len(batch)), lengths)
                own = self.table[index]
                gradient = np.empty_like(own)
                gradient[:, 0] = value
                gradient[:, 1:] = value[:, None] * (sums[row, 1:] - own[:, 1:] * value[:, None])
                gradient = gradient * (error[row] / len(batch))[:, None] + PENALTY * own / len(batch)
                used, slot = np.unique(index, return_inverse=True)
                total = np.zeros((len(used), own.shape[1]), np.float32)
                np.add.at(total, slot, gradient)
                seen[used] += total**2
                self.table[used] -= RATE * total / np.sqrt(seen[used])


def fit(docs: DataFrame, labels: DataFrame) -> FactorisationMachine:
    """Fit a model on labelled documents; ``labels`` holds ``doc_id`` and ``quality`` (0 or 1).

    At most ``TRAIN_DOCS`` labels are used, chosen by a hash of their ids. Rows
    without id or label are ignored. Without any label the model accepts every text.
    """
    import numpy as np

    known = labels.where("doc_id is not null and quality is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
    sample = written(known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(TRAIN_DOCS), "quality-labels")

    def describe(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            rows = [features(text) for text in batch.column(1).to_pylist()]
            rows = [(i.astype(np.int32), v) for i, v in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([i.tobytes() for i, _ in rows], pa.binary()), pa.array([v.tobytes() for _, v in rows], pa.binary())],
                ["quality", "number", "value"])

    # The sample has a fixed bound, so it can be sent to every task.
    texts = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(sample), "doc_id").select("quality", "text")
    described = texts.mapInArrow(describe, "quality int, number binary, value binary").limit(2 * TRAIN_DOCS)

    def train(frames: Iterator) -> Iterator:
        import pandas as pd

        frames = list(frames)
        found = pd.concat(frames) if frames else pd.DataFrame()
        if not len(found):
            return
        found = found.sort_values(["quality", "number", "value"], ignore_index=True)
        good, n = int((found.quality == 1).sum()), len(found)
        model = _untrained((good + 1) / (n + 1))
        rows = [(np.frombuffer(i, np.int32), np.frombuffer(v, np.float32)) for i, v in zip(found.number, found.value)]
        model.fit(rows, found.quality.to_numpy(np.float32))
        yield pd.DataFrame({"good": [(good + 1) / (n + 1)], "weights": [model.table.tobytes()]})

    # One task trains on the bounded sample, so that the driver holds the weights only.
    trained = described.coalesce(1).mapInPandas(train, "good double, weights binary").first()
    if trained is None:
        return _untrained(1.0)
    model = _untrained(trained.good)
    model.table = np.frombuffer(trained.weights, np.float32).reshape(model.table.shape).copy()
    return model


def _untrained(good: float) -> FactorisationMachine:
    """A model that gives every text the share of good ones, or a little less than certainty."""
    return FactorisationMachine(WORD_BUCKETS + LEVELS * len(STATISTICS), min(0.98, good))


def score(docs: DataFrame, model: FactorisationMachine, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every document beside its ``score`` between 0 and 1.

    Whole texts are scored; null and empty texts get the score of their length and structure.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            scores, texts = [], batch.column(batch.num_columns - 1)
            for at in range(0, batch.num_rows, 256):
                rows = [features(text) for text in texts.slice(at, 256).to_pylist()]
                index, value = np.concatenate([i for i, _ in rows]), np.concatenate([v for _, v in rows])
                starts = np.cumsum([0] + [len(i) for i, _ in rows[:-1]])
                scores.extend(shared.value.score(index, value, starts))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores, pa.float64())], [*batch.schema.names[:-1], "score"])

    import numpy as np

    chosen = docs.select(*keep, F.col("text").cast("string").alias("_text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema.fields[:-1])
    return chosen.mapInArrow(scan, f"{fields}, score double")


def accepted(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """The rows of ``docs`` that score at least ``ACCEPTED``, whatever their columns are called."""
    names = [f"column_{i}" for i in range(len(docs.columns))]
    renamed = docs.toDF(*names).withColumn("text", F.col(names[docs.columns.index("text")]))
    return score(renamed, model, names).where(F.col("score") >= ACCEPTED).select(names).toDF(*docs.columns)


def held_out():
    """Whether a document is kept from training, to measure the model on it: one in four by its id's CRC-32."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
