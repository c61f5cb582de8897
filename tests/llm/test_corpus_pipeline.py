"""All stages in a row, on documents whose extra columns have the names that stages use."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from macrolens.tables import read_table

CLASHING = ("score", "mix_times", "mix_time", "document", "fingerprint", "component_id", "hash", "size", "row", "column_0")


def test_stages_keep_columns_of_any_name(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = read_table(spark, folder, "documents").withColumns({c: F.lit(None).cast("string") for c in CLASHING})
    names, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == names, name
        counts.append(docs.count())
    assert all(counts) and docs.columns[:3] == ["doc_id", "start", "n_tokens"] and counts[-1] == counts[-2]
