"""Ranked search equals scoring every document for every text."""

import math
import random
import re
from collections import Counter

import pytest

from chanlens.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def brute(docs, texts, k):
    bags = [(i, Counter(terms(t))) for i, t in docs]
    bags = [(i, bag) for i, bag in bags if bag]
    total, held = sum(sum(bag.values()) for _, bag in bags), Counter(t for _, bag in bags for t in bag)
    out, asked = [], {}
    for key, text in texts:
        asked.setdefault(key, set()).update(terms(text))
    for key, wanted in asked.items():
        found = []
        for i, bag in bags:
            m = 50 + 50 * sum(bag.values()) * len(bags) // total
            score = sum(math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * held[t] + 1)))
                        * (10 ** 9 * bag[t] // (1000 * bag[t] + 20 * m)) for t in wanted if t in bag)
            if score > 0:
                found.append((-score, i is not None, i or 0, i))
        out += [(key, rank + 1, f[3], -f[0]) for rank, f in enumerate(sorted(found)[:k])]
    return out


def in_order(rows):
    return sorted(rows, key=repr)


@pytest.mark.parametrize("batch_rows", [10_000, 9])
def test_search_equals_scoring_everything(spark, batch_rows):
    draw = random.Random(7)
    words = [f"w{i}" for i in range(60)] + ["Über", "日本", "ÉTÉ", "x_y", "a1-b2"]
    docs = [(i, " ".join(draw.choices(words, [1 / (k + 1) for k in range(65)], k=draw.choice([0, 3, 20, 90]))))
            for i in range(150)]
    docs += [(1000 - i, "w3 w4 w5 W3") for i in range(40)]  # equal scores, ranked by id
    texts = [(i, " ".join(draw.choices(words, k=8))) for i in range(12)] + [(90, "w3, w3; W4"), (91, "nowhere"), (92, None)]
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, batch_rows)
    try:
        got = lexical.ranked(spark.createDataFrame(docs, "doc_id long, text string"),
                             spark.createDataFrame(texts, "item long, text string"), "item", k=10)
        assert in_order(map(tuple, got.collect())) == in_order(brute(docs, texts, 10))
    finally:
        spark.conf.set(setting, before)


def test_blocks_of_texts_change_nothing(spark, monkeypatch):
    docs = [(i, f"a{i % 3} b{i % 5} c") for i in range(30)]
    texts = [("x", "a1 b2"), ("y", "b3"), ("x", "a2"), (None, "a0 c"), ("z", "c")]
    tables = (spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(texts, "key string, text string"))
    whole = in_order(map(tuple, lexical.ranked(*tables, "key", k=4).collect()))
    monkeypatch.setattr(lexical.blocks, "__defaults__", (1,))
    assert in_order(map(tuple, lexical.ranked(*tables, "key", k=4).collect())) == whole == in_order(brute(docs, texts, 4))


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    texts = spark.createDataFrame([(1, "x text no 7"), (2, None)], "item int, text string")
    docs = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    got = [tuple(r) for r in lexical.ranked(odd_docs, texts, "item").collect()]
    assert in_order(got) == in_order(brute(docs, [(1, "x text no 7")], 50))
    assert lexical.ranked(no_docs, texts, "item").count() == 0
    assert lexical.ranked(odd_docs, texts.limit(0), "item").count() == 0
