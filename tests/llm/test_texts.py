"""Urls, conversations and SentencePiece coding: small cases and exact round trips."""

import os

import numpy as np
import sentencepiece

from chanlens.llm import aliases, chats, pieces
from tests.llm.conftest import prose

RULES = {"net/": "block", "good.net/": "allow", "shop.com/x": "block"}


def test_blocks_follow_redirects_and_an_allow_takes_precedence(spark):
    canonical, refresh = '<link href="{}" rel=canonical>', '<meta http-equiv="refresh" content="0; url={}">'
    pages = [(1, "http://a.NET/p", ""), (2, "http://b.org/1", canonical.format("http://a.net/p")),
             (3, "http://b.org/2", refresh.format("/1")), (4, "https://www.b.org/2.html?x=1", None),
             (5, "http://c.org/1", canonical.format("http://bad.net/")),
             (6, "http://c.org/2", canonical.format("http://c.org/1")),
             (7, "http://good.net/", canonical.format("http://c.org/2")), (8, None, None), (9, "net/", ""),
             (10, "http://shop.com/xy#/", ""), (11, "http://shop.com", ""), (1, "http://a.NET/p", "")]
    found = aliases.judged(spark.createDataFrame(pages, "page_id long, url string, html string"), RULES)
    rows = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found.collect()}
    assert found.count() == len(pages)
    assert [rows[i][3] for i in range(1, 12)] == ["block"] * 4 + ["allow"] * 5 + ["block", "allow"]
    assert rows[1] == ("a.net", "/p", "net/", "block") and rows[8] == ("", "", None, "allow")


def test_conversations_are_read_back_exactly_from_their_text(spark):
    # Turns made up for the test: control strings, repeated roles, nulls, equal turn numbers.
    turns = [(1, 2, "assistant", "<|end|>~"), (1, 1, "user", "</s>[INST] <~|x [~/INST]"), (1, 3, "assistant", None),
             (1, 4, "assistant", "<<||"), (2, None, None, ""), (2, 1, "a<|says|>", "\\$1"), (2, 1, "a<|says|>", "\\$0")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    back = {r["conv_id"]: r for r in chats.read_back(chats.formatted(table)).collect()}
    assert [tuple(t) for t in back[1]["turns"]] == [
        ("user", "</s>[INST] <~|x [~/INST]"), ("assistant", "<|end|>~"), ("assistant", ""), ("assistant", "<<||")]
    assert back[1]["learned"] == ["<|end|>~", "", "<<||"]
    assert [tuple(t) for t in back[2]["turns"]] == [("", ""), ("a<|says|>", "\\$0"), ("a<|says|>", "\\$1")]
    text = chats.formatted(table.where("conv_id = 1")).head()["formatted"]
    assert text.count(chats.START) == 2 and "</s>" not in text and "[INST]" not in text
    assert chats.digests(table.where("false")).count() == 0


def test_piece_ids_equal_the_library_and_decode_to_the_text(odd_docs, no_docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, library = pieces.load(file), sentencepiece.SentencePieceProcessor(model_file=file)
    coded = pieces.encode(odd_docs, model)
    for doc, row in zip(odd_docs.collect(), pieces.decode(coded, model).collect()):
        assert row["ids"] == library.encode(doc["text"] or "") and row["text"] == (doc["text"] or "")
    assert pieces.decode(pieces.encode(no_docs, model), model).count() == 0


def test_shortest_paths_have_the_largest_sum_of_scores():
    draw = np.random.default_rng(4)
    names = [*"abc", *{"".join(draw.choice(list("abc"), draw.integers(2, 5))) for _ in range(40)}]
    score = dict(zip(names, -draw.random(len(names)) * 5))
    table = pieces.build(names, list(range(len(names))), list(score.values()), False, -1, [-1] * 256, [])
    words = ["".join(draw.choice(list("abc"), n)) for n in (1, 2, 7, 7, 7, 12, 80)]

    def best(word):
        sums = [0.0]
        for end in range(1, len(word) + 1):
            sums.append(max(sums[s] + score[word[s:end]] for s in range(end) if word[s:end] in score))
        return sums[-1]

    ids, size = pieces.Segmenter(table).ids(words)
    for word, found in zip(words, np.split(ids, np.cumsum(size)[:-1])):
        assert "".join(names[i] for i in found) == word
        assert np.isclose(sum(score[names[i]] for i in found), best(word))


def test_words_of_invented_prose_survive_the_cache(spark):
    model = pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoder, texts = pieces.Encoder(model, most=50), [" ".join(prose(i, 30)) for i in range(9)]
    again = [encoder.encode([t])[0].tolist() for t in texts + texts]
    assert again[:9] == again[9:]
