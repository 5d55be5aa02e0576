"""The additive model: held-out accuracy on texts it can tell apart, and odd rows."""

import numpy as np

from chanlens.llm import quality
from tests.llm.conftest import prose


def test_junk_is_rejected_on_held_out_documents(spark, odd_docs, no_docs):
    good = [(i, ". ".join(" ".join(prose(10 * i + k, 12)).capitalize() for k in range(8)), 1) for i in range(150)]
    junk = [(i, " ".join(f"{w.upper()}!!" for w in prose(i, 9) * 6), 0) for i in range(150, 300)]
    rows = spark.createDataFrame(good + junk, "doc_id long, text string, quality int")
    model = quality.train(rows, rows)
    kept = {r["doc_id"] for r in quality.accepted(rows.drop("quality"), model).collect()}
    held = {r["doc_id"] for r in rows.where(quality.held_out(rows.doc_id)).collect()}
    assert len(held) > 30 and kept & held == {i for i in held if i < 150}
    assert quality.accepted(odd_docs, model).schema.names == odd_docs.schema.names
    untrained = quality.train(no_docs, rows.where("false"))
    assert quality.accepted(odd_docs, untrained).count() == odd_docs.count()


def test_pairs_learn_what_single_features_cannot():
    x = np.random.default_rng(3).random((3000, 2))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.fit_additive_model(x[:2000], y[:2000])
    assert ((model.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.9
