"""Language identification: held-out accuracy, odd rows, and what nothing was learned from."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chanlens.llm import languages
from chanlens.llm.quality import held_out

# Invented languages: syllables that only some of them have.
SYLLABLES = {"aa": "ka mi to re su no".split(), "bb": "sch ung ein ver mi".split(), "cc": "çé oux ré la no".split()}


def text(language: str, draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choices(SYLLABLES[language], k=draw.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def learned(spark):
    draw = random.Random(3)
    rows = [(i, lang, text(lang, draw, draw.randint(3, 60)).upper() if i % 9 == 0 else text(lang, draw, draw.randint(3, 60)))
            for i in range(900) for lang in [draw.choices(["aa", "bb", "cc"], [30, 3, 1])[0]]]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    return docs, languages.train(docs, rows=300)


def test_held_out_texts_are_named_right(learned):
    docs, model = learned
    rows = docs.where(held_out(F.col("doc_id"))).select(F.struct("lang").alias("row"), "text")
    got = languages.identified(rows, model).select("row.lang", F.col("lang").alias("found"), "score", "sure").collect()
    assert len(got) > 100
    assert np.mean([r["lang"] == r["found"] for r in got]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in got)
    sure = [r for r in got if r["sure"]]
    assert len(sure) > 0.8 * len(got) and np.mean([r["lang"] == r["found"] for r in sure]) > 0.97


def test_texts_without_letters_are_undetermined(learned, spark, odd_docs):
    _, model = learned
    rows = spark.createDataFrame([(t,) for t in (None, "", " \n", "12 + 3 = ?!", "٣٤", "a", "日本", "ka mi to")], "text string")
    got = {r["row"]["text"]: r for r in languages.identified(rows.select(F.struct("text").alias("row"), "text"), model).collect()}
    for empty in (None, "", " \n", "12 + 3 = ?!", "٣٤"):
        assert (got[empty]["lang"], got[empty]["score"], got[empty]["sure"]) == ("und", 0, False)
    for known in ("a", "日本", "ka mi to"):
        assert got[known]["lang"] in model.languages
    odd = languages.identified(odd_docs.select(F.struct("doc_id", "row").alias("row"), "text"), model)
    assert odd.count() == odd_docs.count()


def test_nothing_learned_names_nothing(spark, odd_docs, no_docs):
    for docs in (no_docs, odd_docs):
        model = languages.train(docs.withColumn("lang", F.lit(None).cast("string")))
        got = languages.identified(odd_docs.select(F.struct("doc_id").alias("row"), "text"), model).collect()
        assert {r["lang"] for r in got} == {"und"} and not any(r["sure"] for r in got)
    one = languages.train(odd_docs.withColumn("lang", F.lit("xx")))
    named = languages.identified(odd_docs.select(F.struct("doc_id").alias("row"), "text"), one)
    assert {r["lang"] for r in named.collect()} == {"xx", "und"}


def test_subwords_do_not_depend_on_neighbouring_texts_or_windows(monkeypatch):
    import pyarrow as pa
    from chanlens.llm.arrays import text_parts

    def bags(texts):
        reader, out = languages.Subwords(), [[] for _ in texts]
        for part in text_parts(pa.array(texts)):
            for bucket, row in reader.read(part):
                for b, r in zip(bucket, row):
                    out[part.first + r].append(int(b))
        return [sorted(b) for b in out]

    texts = ["one two", "", "Three", "one two", "x" * 50]
    alone = [bags([t])[0] for t in texts]
    assert bags(texts) == alone
    monkeypatch.setattr(languages, "WINDOW", 5)
    assert bags(texts) == alone


def test_trust_follows_errors():
    logits = np.array([[4.0, 0], [3, 0], [2, 0], [1, 0]] * 50)
    y = np.array([0, 0, 0, 1] * 50)
    scale, least = languages.calibrated(logits, y)
    chance = languages.softmax(scale * logits).max(axis=1)
    assert least == pytest.approx(chance[2]) and np.mean(y[chance >= least]) == 0
