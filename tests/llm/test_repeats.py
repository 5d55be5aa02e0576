"""Passages shared between documents: planted ones are found and cut once, others stay."""

import random

import pytest

from chanlens.llm import repeats
from tests.llm.conftest import prose


def covered(words: list[str], size: int, known: set) -> set[int]:
    """Places of all words that lie in a run of ``size`` words out of ``known``."""
    return {at + k for at in range(len(words) - size + 1) if tuple(words[at:at + size]) in known
            for k in range(size)}


@pytest.mark.parametrize("batch_rows", [10_000, 7])
def test_frequent_words_hide_no_passage(spark, batch_rows):
    """Few different words and many documents: every run is compared with all others."""
    draw, size = random.Random(5), 8
    phrases = [draw.choices("abc", k=12) for _ in range(6)]
    texts = {i: sum((draw.choices("abc", k=draw.randint(0, 9)) + draw.choice(phrases)
                     for _ in range(draw.randint(0, 4))), []) for i in range(120)}
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()], "doc_id long, text string")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, batch_rows)
    try:
        spans, ids = repeats.shared_passages(docs, least_words=size, leading_words=3)
        found = {r["doc_id"]: r for r in spans.join(ids, "key").collect()}
        keys = {r["doc_id"]: r["key"] for r in ids.collect()}
    finally:
        spark.conf.set(setting, before)
    runs = {i: {tuple(w[at:at + size]) for at in range(len(w) - size + 1)} for i, w in texts.items()}
    for i, words in texts.items():
        others = set().union(*(runs[j] for j in texts if j != i))
        earlier = set().union(*(runs[j] for j in texts if j != i and keys[j] < keys[i]))
        for name, known in (("repeats", others), ("cuts", earlier)):
            spans = found[i][name] if i in found else []
            assert {k for s in spans for k in range(*s)} == covered(words, size, known)


def test_words_repeated_over_and_over_add_few_suffixes_and_are_cut_whole(spark):
    def text(seed: int, unit: str, times: int) -> list[str]:
        return prose(seed, 40) + unit.split() * times + prose(seed + 1, 40)

    units = ("no", "so on", "one two three")
    words = {i: text(10 * i, units[i % 3], (40, 90, 300)[i // 3]) for i in range(9)}
    words[9] = ["no"] * 200
    words[10] = ["no"] * 60 + ["so", "on"] * 70 + ["no"] * 80
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in words.items()], "doc_id long, text string")
    sizes = {r["doc_id"]: len(r["places"]) for r in repeats.suffix_starts(docs).collect()}
    assert all(sizes[i] <= sizes[i - 3] + 2 for i in (6, 7, 8))

    spans, ids = repeats.shared_passages(docs)
    keys = {r["doc_id"]: r["key"] for r in ids.collect()}
    found = {r["doc_id"]: r for r in spans.join(ids, "key").collect()}
    runs = {i: {tuple(w[at:at + 50]) for at in range(len(w) - 49)} for i, w in words.items()}
    for i, w in words.items():
        for name, others in (("repeats", set(words) - {i}), ("cuts", {j for j in words if keys[j] < keys[i]})):
            places = [k for s in (found[i][name] if i in found else []) for k in range(*s)]
            assert len(places) == len(set(places))
            assert set(places) == covered(w, 50, set().union(*(runs[j] for j in others)))


def test_planted_passages_are_found_exactly_and_one_copy_stays(spark):
    passage, short = prose(1, 60), prose(2, 49)
    words = {i: prose(100 + i, 80) for i in range(12)}
    for i in range(5):
        words[i] = words[i][:10 * i] + passage + words[i][10 * i:]
    for i in (6, 7):
        words[i] = short + words[i]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in words.items()], "doc_id long, text string")
    spans, ids = repeats.shared_passages(docs)
    found = {r["doc_id"]: [tuple(s) for s in r["repeats"]] for r in spans.join(ids, "key").collect()}
    assert found == {i: [(10 * i, 10 * i + 60)] for i in range(5)}
    left = {r["doc_id"]: r["text"] for r in repeats.cut_passages(docs).collect()}
    assert sum(" ".join(passage) in text for text in left.values()) == 1
    for i, text in left.items():
        expected = words[i] if i >= 5 or " ".join(passage) in text else words[i][:10 * i] + words[i][10 * i + 60:]
        assert text.split() == expected


def test_odd_rows_lose_no_row_and_copies_keep_their_text_once(odd_docs, no_docs):
    left = repeats.cut_passages(odd_docs)
    assert left.schema.names == odd_docs.schema.names
    rows = left.collect()
    assert len(rows) == odd_docs.count()
    assert sum(r["doc_id"] == 6 and len(r["text"]) == 300_000 for r in rows) == 1
    assert any(r["text"] and len(r["text"].split()) == 120 for r in rows)
    assert repeats.cut_passages(no_docs).count() == 0
