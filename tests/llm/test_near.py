"""Near-duplicate documents against brute force over all pairs."""

import random
from collections import Counter

from chanlens.llm import near
from tests.llm.conftest import prose


def edited(words, seed, edits):
    draw, words = random.Random(seed), list(words)
    for at in draw.sample(range(len(words)), edits):
        words[at] = f"w{seed}x{at}"
    return words


def brute_force(texts):
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} for i, w in texts.items()}
    links = [(a, b) for a in sets for b in sets
             if a != b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    classes = {i: i for i in sets}
    for _ in sets:
        for a, b in links:
            classes[a] = min(classes[a], classes[b])
    return Counter(a for a, _ in links), classes


def test_links_and_classes_equal_brute_force(spark):
    texts = {}
    for family in range(6):
        words = prose(family, 150)
        for copy in range(8):
            texts[len(texts)] = edited(words, 10 * family + copy, copy // 2)
    texts |= {100 + k: prose(900 + k, 60) for k in range(20)}
    texts |= {200: ["short", "text"], 201: ["short", "text"], 202: ["short"]}
    rows = [(i, " ".join(words)) for i, words in texts.items()]
    found = near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    links, classes = brute_force(texts)
    assert {r["doc_id"]: r["n_links"] for r in found} == {i: links[i] for i in texts}
    assert {r["doc_id"]: r["class_id"] for r in found} == classes
    assert {r["doc_id"] for r in found if r["kept"]} == set(classes.values())


def test_one_group_wider_than_a_block_keeps_every_link(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_TEXTS", 7)
    words = prose(5, 200)
    rows = [(i, " ".join(edited(words, i, 1))) for i in range(40)]
    found = near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["n_links"], r["class_id"]) for r in found} == {(39, 0)}


def test_prefixes_shorten_until_the_recall_is_reached():
    assert near.prefix_length(0.8, 0.5) == near.DEPTH
    length = near.prefix_length(0.8, near.RECALL)
    assert 1 - (1 - 0.8 ** length) ** near.TREES >= near.RECALL > 1 - (1 - 0.8 ** (length + 1)) ** near.TREES


def test_odd_rows_keep_one_row_of_each_text_and_all_columns(odd_docs, no_docs):
    kept = near.keep_one_of_each(odd_docs)
    assert kept.schema == odd_docs.schema
    texts = [r["text"] or "" for r in kept.collect()]
    assert len(texts) == len(set(texts)) and "another text under a used id" in texts
    assert sum(len(t.split()) == 120 for t in texts) == 1  # the copies, also with other spacing
    assert near.keep_one_of_each(no_docs).count() == 0
