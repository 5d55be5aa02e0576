"""Packed sequences: every id once, in order, and hardly any padding."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from chanlens.llm import packing, queries
from tests.llm.conftest import prose


def test_all_ids_are_packed_once_and_only_full_lengths_occur(spark, odd_docs):
    docs = spark.createDataFrame([(i, " ".join(prose(i, 40 * i)) + "<|endoftext|>") for i in range(1, 40)],
                                 "doc_id long, text string")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack(docs, **queries.vocabulary()).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p["length"] == len(p["ids"])
        texts[p["doc_id"]].append((p["start"], p["ids"]))
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for row in docs.collect():
        ids = [i for _, part in sorted(texts[row["doc_id"]]) for i in part]
        assert ids == [*tokenizer.encode(row["text"], add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] <= packing.SEQUENCE and ends[-1] & (ends[-1] - 1) == 0


def test_curve_visits_every_cell_once_in_unit_steps():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    order = packing.hilbert_index(points, 3)
    assert sorted(order) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(order)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("name", ["odd_docs", "no_docs"])
def test_odd_rows_are_packed_as_often_as_they_occur(name, request):
    docs = request.getfixturevalue(name)
    pieces = packing.pack(docs, with_ids=False, **queries.vocabulary())
    assert pieces.where("start = 0").count() == docs.count()
