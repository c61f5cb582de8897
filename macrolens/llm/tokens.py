"""Documents as token ids in compressed binary blocks.

A written data set is a folder with two tables:

* ``dictionary``: one zstandard dictionary, trained on serialised id arrays, and
  its SHA-256 hash.
* ``blocks``: documents in ascending ``doc_id`` order. Each document is one
  zstandard frame made with the shared dictionary; a block joins the frames of
  neighbours in ``payload`` and indexes them by ``doc_ids``, ``offsets`` and
  ``n_tokens``, so one short document is read by slicing and decompressing its
  own frame only. ``dictionary_hash`` says which dictionary a block needs.

Ids are little-endian, two bytes each if the vocabulary allows, else four.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macrolens.llm.tables import id_range, lasting, slices

#: Documents, and the longest of them in characters, that the dictionary is trained on.
SAMPLE_DOCS, SAMPLE_CHARS = 500, 8_192
DICTIONARY_BYTES = 65_536
BLOCK_BYTES, BLOCK_DOCS = 1 << 20, 4_096
#: Distinct words whose ids a Python worker remembers.
KNOWN_WORDS = 600_000

BLOCKS = ("shard int, first_doc long, last_doc long, shard_start long, doc_ids array<long>, n_tokens array<long>, "
          "offsets array<long>, payload binary, id_bytes int, dictionary_hash string")


def word_encoder(tokenizer, id_bytes: int) -> Callable[[list[str]], list[bytes]]:
    """Encode texts word by word, each distinct word once.

    Right for tokenizers that split at white space and drop it, as words then
    never influence each other. In Latin-1 text, letters are lowered first and a
    final comma or full stop is encoded apart, which such a tokenizer with lower
    case does as well; this leaves fewer distinct words.
    """
    import numpy as np

    kind = np.dtype("<u2" if id_bytes == 2 else "<u4")
    ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
    ends_word[[number for token, number in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
    known: dict[str, bytes] = lasting(f"{id_bytes}-byte words of {hashlib.sha256(tokenizer.to_str().encode()).hexdigest()}")

    def learn(words: list[str]) -> None:
        # Words of letters are encoded together, which is faster; each ends with a token that says so.
        letters = [word for word in words if word.isalpha()] if ends_word.any() else []
        single = [word for word in words if not word.isalpha()] if letters else words
        for at in range(0, len(letters), 512):
            part = letters[at : at + 512]
            ids = np.array(tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, kind)
            stops = ((np.flatnonzero(ends_word[ids]) + 1) * id_bytes).tolist()
            if len(stops) == len(part):
                raw = ids.tobytes()
                known.update((word, raw[low:high]) for word, low, high in zip(part, [0, *stops], stops))
            else:
                single += part
        for word, found in zip(single, tokenizer.encode_batch_fast(single, add_special_tokens=False)):
            known[word] = np.array(found.ids, kind).tobytes()

    def encode(texts: list[str]) -> list[bytes]:
        if len(known) > KNOWN_WORDS:
            # Words learned early are the frequent ones.
            for word in list(known)[KNOWN_WORDS // 2 :]:
                del known[word]
        split = []
        for text in texts:
            try:
                text.encode("latin-1")
                # In lower case, "<|EndOfText|>" would look like a special token.
                text = text if "<|" in text else text.lower()
            except UnicodeEncodeError:
                pass
            split.append(text.replace("\n", " ").split(" "))
        # Each word is looked up once; most lookups wait for memory, as the dictionary is large.
        found = [list(map(known.get, words)) for words in split]
        new = {word for words, ids in zip(split, found) for word, x in zip(words, ids) if x is None}
        ends = {word: word[:-1] for word in new if word[-1:] in (".", ",") and word[:-1].isalpha()}
        # difference() looks words up in a dictionary; the minus sign would walk through all known words.
        learn(list(new.difference(ends).union(set(ends.values()).difference(known), {".", ","}.difference(known))))
        for word, start in ends.items():
            known[word] = known[start] + known[word[-1]]
        return [b"".join([known[word] if x is None else x for word, x in zip(words, ids)]) for words, ids in zip(split, found)]

    return encode


def text_encoder(tokenizer, id_bytes: int) -> Callable[[list[str]], list[bytes]]:
    """Encode whole texts; right for every tokenizer."""
    from array import array

    kind = "H" if id_bytes == 2 else "I"
    return lambda texts: [array(kind, x.ids).tobytes() for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _encoder(tokenizer_json: str, by_word: bool) -> tuple[Callable[[list[str]], list[bytes]], int]:
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    id_bytes = 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4
    return (word_encoder if by_word else text_encoder)(tokenizer, id_bytes), id_bytes


def train_dictionary(docs: DataFrame, tokenizer_json: str, by_word: bool) -> bytes:
    """A dictionary from up to ``SAMPLE_DOCS`` short documents, chosen by a hash of their ids.

    Empty if there are too few documents to train on; frames then stand alone.
    """
    ids = [r.doc_id for r in docs.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS).collect()]
    sample = docs.where(F.col("doc_id").isin(ids) & (F.length("text") <= SAMPLE_CHARS)).select("doc_id", "text").limit(4 * SAMPLE_DOCS)

    def train(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import zstandard

        rows = sorted(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        encode, _ = _encoder(tokenizer_json, by_word)
        arrays = encode([text for _, text in rows])
        try:
            trained = zstandard.train_dictionary(DICTIONARY_BYTES, [x for x in arrays if x]).as_bytes()
        except (zstandard.ZstdError, ValueError):
            trained = b""
        yield pa.RecordBatch.from_arrays([pa.array([trained], pa.binary())], ["dictionary"])

    # One task trains on the bounded sample, so that the driver needs neither the texts nor the tokenizer's tables.
    found = sample.coalesce(1).mapInArrow(train, "dictionary binary").first()
    return bytes(found.dictionary) if found else b""


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, by_word: bool = False, shards: int | None = None) -> None:
    """Encode every whole text, end it with ``end_id`` and write the data set to ``path``.

    A null text counts as empty, so it holds the end id alone. Rows without
    ``doc_id`` come first; repeated rows are written as often as they occur.
    An empty table gives a data set without blocks. ``by_word`` is for
    tokenizers that split at white space and drop it.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    dictionary = train_dictionary(docs, tokenizer_json, by_word)
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, bytearray(dictionary))], "dictionary_hash string, dictionary binary").coalesce(1).write.parquet(f"{path}/dictionary")

    def compress(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import zstandard

        encode, id_bytes = _encoder(tokenizer_json, by_word)
        shared = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary)) if dictionary else zstandard.ZstdCompressor(level=3)
        end = end_id.to_bytes(id_bytes, "little")
        # Few texts at a time, as split texts take much memory.
        for batch in slices(batches, 128):
            arrays = [x + end for x in encode(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) // id_bytes for x in arrays], pa.int64()), pa.array([id_bytes] * len(arrays), pa.int32()),
                 pa.array([shared.compress(x) for x in arrays], pa.binary())],
                ["doc_id", "n_tokens", "id_bytes", "frame"])

    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    shard = id_range(docs, shards)

    def pack(batches: Iterator) -> Iterator:
        import pyarrow as pa

        schema = pa.schema([("shard", pa.int32()), ("first_doc", pa.int64()), ("last_doc", pa.int64()), ("shard_start", pa.int64()),
                            ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())),
                            ("payload", pa.binary()), ("id_bytes", pa.int32()), ("dictionary_hash", pa.string())])
        ids, counts, frames, size, start, last = [], [], [], 0, 0, None

        def block():
            offsets = [0]
            for frame in frames:
                offsets.append(offsets[-1] + len(frame))
            known = [i for i in ids if i is not None]
            row = {"shard": last[0], "first_doc": min(known, default=None), "last_doc": max(known, default=None), "shard_start": start,
                   "doc_ids": ids, "n_tokens": counts, "offsets": offsets, "payload": b"".join(frames), "id_bytes": last[1], "dictionary_hash": name}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for number, doc_id, n, width, frame in zip(*(c.to_pylist() for c in batch.columns)):
                if frames and (last[0] != number or size + len(frame) > BLOCK_BYTES or len(frames) == BLOCK_DOCS):
                    yield block()
                    start = start + sum(counts) if last[0] == number else 0
                    ids, counts, frames, size = [], [], [], 0
                ids.append(doc_id)
                counts.append(n)
                frames.append(frame)
                size, last = size + len(frame), (number, width)
        if frames:
            yield block()

    frames = docs.mapInArrow(compress, "doc_id long, n_tokens long, id_bytes int, frame binary").withColumn("shard", F.least(shard, F.lit(shards - 1)))
    dealt = frames.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "doc_id")
    dealt.select("shard", "doc_id", "n_tokens", "id_bytes", "frame").mapInArrow(pack, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of a written data set.

    ``ids`` holds the ids as little-endian 32-bit integers. With ``doc_ids``
    only blocks that may hold them are read and only their frames decompressed.
    """
    dictionary = bytes(spark.read.parquet(f"{path}/dictionary").first().dictionary)
    name = hashlib.sha256(dictionary).hexdigest()
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    # One row per shard; their number is a setting, not a matter of the data.
    totals = blocks.groupBy("shard").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    starts = totals.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    wanted = set(doc_ids) if doc_ids is not None else None
    if wanted is not None:
        within = F.lit(False)
        for doc_id in wanted:
            within |= (F.col("first_doc") <= doc_id) & (F.col("last_doc") >= doc_id)
        blocks = blocks.where(within)

    def unpack(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa
        import zstandard

        shared = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)) if dictionary else zstandard.ZstdDecompressor()
        for batch in batches:
            for i in range(batch.num_rows):
                row = {k: batch.column(k)[i].as_py() for k in batch.schema.names}
                if row["dictionary_hash"] != name:
                    raise ValueError("a block was written with another dictionary")
                start, out = row["before"] + row["shard_start"], []
                payload = memoryview(row["payload"])
                for k, (doc_id, n) in enumerate(zip(row["doc_ids"], row["n_tokens"])):
                    if wanted is None or doc_id in wanted:
                        raw = shared.decompress(payload[row["offsets"][k] : row["offsets"][k + 1]])
                        ids = np.frombuffer(raw, "<u2" if row["id_bytes"] == 2 else "<u4").astype("<u4").tobytes()
                        out.append((doc_id, start, n, ids))
                    start += n
                for at in range(0, len(out), 512):
                    columns = list(zip(*out[at : at + 512]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])

    used = blocks.join(F.broadcast(starts), "shard").select("before", "shard_start", "doc_ids", "n_tokens", "offsets", "payload", "id_bytes", "dictionary_hash")
    return used.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")
