"""Spelling variants equal comparing every pair of words; grams leave no near word out."""

import random
import re
from collections import Counter

from chanlens.llm import spelling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def brute(texts):
    counts = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    others = {w: [o for o in counts if near(w, o)] for w in counts}
    forms = {}
    for word, found in others.items():
        best = min(found, key=lambda o: (-counts[o], o), default=None)
        if best and counts[best] >= 5 * counts[word]:
            forms[word] = best

    def root(word):
        return root(forms[word]) if word in forms else word

    return {(w, forms.get(w), root(w), n, len(others[w]), counts.get(forms.get(w))) for w, n in counts.items()}


def edited(word: str, draw: random.Random) -> str:
    at, letter = draw.randrange(len(word)), draw.choice("abné")
    return draw.choice([word[:at] + word[at + 1:], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:]])


def test_variants_equal_comparing_every_pair(spark, monkeypatch):
    """Few letters and common endings, so that many words share their grams."""
    monkeypatch.setattr(spelling, "COMMON", 3)
    draw = random.Random(11)
    base = ["".join(draw.choices("abnÉ", k=draw.randint(3, 9))) + draw.choice(["ation", "anana", "ÿ×é"]) for _ in range(60)]
    words = []
    for word in base:
        variant = edited(word, draw)
        words += [word] * 150 + [variant] * draw.choice([5, 29, 30, 31]) + [edited(variant, draw)] * 5 + [edited(word, draw)] * 4
    draw.shuffle(words)
    texts = [" ".join(words[i::97]) + ", A-Z 12" for i in range(97)] + [None, ""]
    got = spelling.variants(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert len(got) == len({r["word"] for r in got})
    assert {tuple(r) for r in got} == brute(texts)
    assert any(r["form"] and r["root"] != r["form"] for r in got)


def test_no_single_edit_changes_all_grams_read():
    draw = random.Random(2)
    for _ in range(3000):
        length = draw.randint(6, 14) + 2
        holders = [sorted((draw.choice([0, 0, 60, 900]) for _ in range(min(5, length - at) - 2)), reverse=True)
                   for at in range(length - 2)]
        sizes, places = spelling.chosen_grams(holders)
        for edit in range(length):
            assert any(not at <= edit < at + sizes[at] for at in places)


def test_odd_and_empty_tables(odd_docs, no_docs):
    assert {tuple(r) for r in spelling.variants(odd_docs).collect()} == brute([r["text"] for r in odd_docs.collect()])
    assert spelling.variants(no_docs).count() == 0
