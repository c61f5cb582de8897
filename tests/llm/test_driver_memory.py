"""What the driver holds stays small, however many tasks and documents there are."""

import sys

import numpy as np

from macrolens.llm import decontaminate, tokens
from macrolens.llm.queries import END_ID, tokenizer_json


def test_latent_space_sends_one_table_for_each_step(spark, monkeypatch):
    rng = np.random.default_rng(3)
    passages = [rng.integers(1, 60, 12).astype(np.int32) for _ in range(40)]
    weights = np.r_[0, rng.uniform(1, 3, 59)].astype(np.float32)
    df = spark.createDataFrame([(bytearray(ids.tobytes()),) for ids in passages], "ids binary").repartition(4)
    sent, collect = [], type(df).collect

    def counted(self):
        rows = collect(self)
        sent.append(sum(len(value) for row in rows for value in row if isinstance(value, (bytes, bytearray))))
        return rows

    monkeypatch.setattr(type(df), "collect", counted)
    space = decontaminate.latent_space(df, weights, dimensions=60)
    assert sent == [60 * 60 * 4] * (decontaminate.POWER_STEPS + 1)

    # With all dimensions kept, the weighted passages lie wholly in the space.
    rows = np.zeros((40, 60))
    for row, ids in zip(rows, passages):
        np.add.at(row, ids, weights[ids])
    base = space[1:] / weights[1:, None]
    assert np.allclose(rows[:, 1:] @ base @ base.T, rows[:, 1:], atol=1e-3)


def test_driver_encodes_no_documents(spark, tmp_dir, monkeypatch):
    monkeypatch.delitem(sys.modules, "_macrolens_worker", raising=False)
    texts = [" ".join(f"word{i * k % 97}" for k in range(200)) for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokens.write_tokens(docs, f"{tmp_dir}/tokens", tokenizer_json(), END_ID, by_word=True)
    assert len(spark.read.parquet(f"{tmp_dir}/tokens/dictionary").first().dictionary) > 0
    assert tokens.read_tokens(spark, f"{tmp_dir}/tokens").count() == 300
    # Words that this process has encoded would be remembered here.
    assert "_macrolens_worker" not in sys.modules
