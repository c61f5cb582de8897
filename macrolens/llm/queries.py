"""One query for each operation, over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolens.llm import alignment, bpe, decontaminate, licenses, mixing, pages, passages, quality, secrets, simhash, sketches, tokens
from macrolens.session import new_run_dir
from macrolens.tables import read_table

#: The tokenizer file, in the folder that TOKENIZER_DIR names, and the id that ends a document.
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1


def tokenizer_json() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def token_blocks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token ids, read the files back and digest each document's ids."""
    path = new_run_dir(spark, "token-blocks")
    tokens.write_tokens(read_table(spark, sf_dir, "documents"), path, tokenizer_json(), END_ID, by_word=True)
    return tokens.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose four-word SimHash fingerprints differ in at most four bits."""
    return simhash.near_duplicates(read_table(spark, sf_dir, "documents"), words_per_shingle=4, max_bits=4)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find documents that hold passages of the benchmark, so that they can be left out of training."""
    return decontaminate.contaminated(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def text_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality with a model that never saw the held-out documents' labels."""
    docs = read_table(spark, sf_dir, "documents")
    model = quality.fit(docs, read_table(spark, sf_dir, "labels").where(~quality.held_out()))
    scored = quality.score(docs, model, ["doc_id"])
    return scored.select("doc_id", quality.held_out().alias("held_out"), "score", (F.col("score") >= quality.ACCEPTED).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take words from every source near its target weight."""
    return mixing.mix(read_table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove multi-line passages that several documents share from all but the first."""
    return passages.without_repeated_passages(read_table(spark, sf_dir, "documents"))


def sketch_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint every document and compare it with an edited copy and the next document."""
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return sketches.compare_edited(read_table(spark, sf_dir, "documents"), ranges)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the article of every web page."""
    return pages.extract(read_table(spark, sf_dir, "pages")).select("*", F.length("text").cast("long").alias("n_chars"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Locate secrets in every document, with a digest of those that fixed patterns find."""
    found = secrets.find_secrets(read_table(spark, sf_dir, "documents"))
    base = F.filter("found", lambda s: s["kind"] != "novel")

    def number(kind: str):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", number("assign"), number("access"), number("hex"), F.sha2(secrets.listed(base), 256).alias("base_sha256"), secrets.listed(F.col("found")).alias("spans"))


def license_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the licenses that documents name or grant."""
    return licenses.scan(read_table(spark, sf_dir, "documents"))


def aligned_tokenizers() -> tuple[str, bytes]:
    """The files of the two tokenizers that are compared, in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def tokenizer_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare how two tokenizers cut every document, to carry what one model learned over to another vocabulary."""
    return alignment.link_statistics(read_table(spark, sf_dir, "documents"), *aligned_tokenizers())


def encoded_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document and decode it again, with digests to compare with other tools' results."""
    encoded = bpe.encode(read_table(spark, sf_dir, "documents"), tokenizer_json())
    decoded = bpe.decode(encoded, tokenizer_json())
    n_tokens = F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return decoded.select("doc_id", n_tokens, F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
