"""From raw documents to a mixed, tokenised training corpus.

Each stage takes the documents that the stage before it kept, decides on all of
them and returns what goes on. ``run`` applies the stages to the ``documents`` of
a folder and writes every stage's result, so that a later stage never repeats an
earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macrolens.llm import decontaminate, mixing, quality, simhash, tokens
from macrolens.llm.queries import END_ID, tokenizer_json
from macrolens.llm.tables import without_ids, written
from macrolens.session import new_run_dir
from macrolens.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the folder's ``labels``."""
    model = quality.fit(docs, read_table(spark, sf_dir, "labels"))
    return quality.accepted(docs, model)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked."""
    return simhash.one_per_group(docs, words_per_shingle=4, max_bits=4)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the folder's ``benchmark``."""
    found = decontaminate.contaminated(docs, read_table(spark, sf_dir, "benchmark"))
    return without_ids(docs, written(found.select("doc_id").distinct(), "benchmark-documents"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixing.mixed(docs)


def token_blocks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, read from the written blocks: ``doc_id``, ``start``, ``n_tokens`` and ``ids``."""
    path = new_run_dir(spark, "corpus-tokens")
    tokens.write_tokens(docs, path, tokenizer_json(), END_ID, by_word=True)
    return tokens.read_tokens(spark, path)


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed_sources),
    ("token blocks", token_blocks),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
