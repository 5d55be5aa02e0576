"""Ranked search by words: the best documents for each of many texts, in whole numbers.

The index is cut by document length.  Documents whose lengths give the same normaliser ``m`` form
a stratum; in a stratum the documents holding a term lie ordered by how often they hold it, so the
share of a term in a score, its impact, is computed once per count.  The last impact of every term
bounds what a stratum can give a text.  Strata are visited from the highest bound down, until it
falls below the scores already found.

Documents are tokenized once; only terms that some text asks for are kept.  Texts are handled in
blocks of a fixed number of terms, so none of this depends on how many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanlens.llm.arrays import Part, WordReader, Words, text_parts
from chanlens.llm.graph import settle

BLOCK_TERMS = 1 << 18
FLAT, SLOPE, UNIT = 50, 50, 1_000_000_000


class TermReader(WordReader):
    """Reads terms: runs of ASCII letters and digits and of all other characters beyond ASCII."""

    def __init__(self) -> None:
        letters = set(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
        super().__init__(bytes(b for b in range(128) if b not in letters))
        self.codes = self.codes.copy()
        self.codes[ord("A"):ord("Z") + 1] = self.codes[ord("a"):ord("z") + 1]

    def parts(self, column: pa.Array) -> Iterator[tuple[Part, Words]]:
        for part in text_parts(column):
            yield part, self.read(part)


class Texts(NamedTuple):
    """A block of texts: their ids, the sorted terms they ask for, and each text's terms.

    ``asked`` holds positions in ``terms``, text by text; ``first`` is where each text begins.
    """

    ids: list
    terms: np.ndarray
    asked: np.ndarray
    first: np.ndarray


def asked_terms(texts: DataFrame, key: str) -> DataFrame:
    """``key, term``: every different term of every text, as a hash."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = TermReader()
        for batch in batches:
            for part, words in reader.parts(batch.column("text")):
                keys = batch.column("key").slice(part.first).take(pa.array(words.row))
                yield pa.RecordBatch.from_arrays([keys, pa.array(words.hash.view(np.int64))], ["key", "term"])

    kind = texts.schema[key].dataType.simpleString()
    return texts.select(F.col(key).alias("key"), "text").mapInArrow(read, f"key {kind}, term long").distinct()


def blocks(asked: DataFrame, size: int = BLOCK_TERMS) -> Iterator[Texts]:
    """Whole texts with ``size`` terms together, or one text with more."""
    ids, terms, first = [], [], []

    def block() -> Texts:
        every, place = np.unique(np.array(terms, np.int64), return_inverse=True)
        return Texts(ids, every, place, np.array(first))

    for row in asked.orderBy("key").toLocalIterator():
        if not ids or row["key"] != ids[-1]:
            if len(terms) >= size:
                yield block()
                ids, terms, first = [], [], []
            ids.append(row["key"])
            first.append(len(terms))
        terms.append(row["term"])
    if ids:
        yield block()


def postings(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """``doc_id, n, terms, counts`` of every document with a term: its length and what was asked for."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = TermReader()
        for batch in batches:
            for part, words in reader.parts(batch.column("text")):
                rows = part.stop - part.first
                length = np.bincount(words.row, minlength=rows)
                hashes = words.hash.view(np.int64)
                place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                hit = terms[place] == hashes
                found, count = np.unique(words.row[hit] * len(terms) + place[hit], return_counts=True)
                ends = pa.array(np.searchsorted(found, np.arange(rows + 1) * len(terms)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(part.first, rows), pa.array(length),
                     pa.ListArray.from_arrays(ends, pa.array((found % len(terms)).astype(np.int32))),
                     pa.ListArray.from_arrays(ends, pa.array(count.astype(np.int32)))],
                    ["doc_id", "n", "terms", "counts"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        read, f"doc_id {kind}, n long, terms array<int>, counts array<int>").where("n > 0")


def holders(index: DataFrame, terms: int) -> np.ndarray:
    """How many documents of ``index`` hold each term, added up within tasks first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten(), minlength=terms)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["term", "docs"])

    found = (index.select("terms").mapInArrow(count, "term long, docs long")
             .groupBy("term").agg(F.sum("docs").alias("docs")).toPandas())
    out = np.zeros(terms, np.int64)
    out[found["term"]] = found["docs"]
    return out


class Stratum(NamedTuple):
    """Documents of one ``m``: for each term held, its postings by rising count.

    ``start`` and ``stop`` bound the postings of ``terms``; ``doc`` and ``impact`` belong to them.
    """

    docs: int
    terms: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    doc: np.ndarray
    impact: np.ndarray

    def scores(self, asked: np.ndarray) -> np.ndarray:
        """The score of every document for a text with these terms."""
        place = np.minimum(np.searchsorted(self.terms, asked), len(self.terms) - 1)
        place = place[self.terms[place] == asked]
        size = self.stop[place] - self.start[place]
        at = np.repeat(self.start[place] - np.cumsum(size) + size, size) + np.arange(size.sum())
        total = np.zeros(self.docs, np.int64)
        np.add.at(total, self.doc[at], self.impact[at])
        return total


def stratum(m: int, terms: pa.ListArray, counts: pa.ListArray, weights: np.ndarray) -> Stratum:
    size = terms.value_lengths().to_numpy(zero_copy_only=False)
    doc = np.repeat(np.arange(len(size)), size)
    term, count = (x.flatten().to_numpy().astype(np.int64) for x in (terms, counts))
    order = np.lexsort((count, term))
    doc, term, count = doc[order], term[order], count[order]
    fresh = np.append(True, (term[1:] != term[:-1]) | (count[1:] != count[:-1]))[:len(term)]
    once = np.flatnonzero(fresh)
    impact = weights[term[once]] * (UNIT * count[once] // (1000 * count[once] + 20 * m))
    held, start = np.unique(term, return_index=True)
    return Stratum(len(size), held, start, np.append(start[1:], len(term))[:len(held)], doc,
                   np.repeat(impact, np.diff(np.append(once, len(term)))))


def best(scores: np.ndarray, k: int, least: int) -> np.ndarray:
    """Places of the ``k`` highest scores of ``least`` or more; the first of equal ones."""
    at = np.flatnonzero(scores >= least)
    if len(at) > k:
        bar = np.partition(scores[at], -k)[-k]
        above = at[scores[at] > bar]
        at = np.concatenate([above, at[scores[at] == bar][:k - len(above)]])
    return at


def visited(index: DataFrame, texts: Texts, weights: np.ndarray, k: int) -> DataFrame:
    """``text, doc_id, score``: what each task finds among its strata, all top results included.

    ``index`` has ``m`` and lies sorted by it and the id, so equal scores of a stratum are found in
    the order of ids.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = np.zeros((len(texts.ids), k), np.int64)
        ends = np.append(texts.first[1:], len(texts.asked))
        for batch in batches:
            m = batch.column("m").to_numpy()
            edges = np.flatnonzero(np.concatenate([[True], m[1:] != m[:-1], [True]])) if len(m) else [0]
            strata, bounds = [], np.zeros((len(edges) - 1, len(texts.ids)), np.int64)
            for s, (low, high) in enumerate(zip(edges[:-1], edges[1:])):
                part = batch.slice(low, high - low)
                strata.append(stratum(int(m[low]), part.column("terms"), part.column("counts"), weights))
                most = np.zeros(len(weights), np.int64)
                most[strata[s].terms] = strata[s].impact[strata[s].stop - 1]
                bounds[s] = np.add.reduceat(most[texts.asked], texts.first)
            text, doc, score = [], [], []
            for i, (low, high) in enumerate(zip(texts.first, ends)):
                for s in np.argsort(-bounds[:, i], kind="stable"):
                    least = max(top[i, 0], 1)
                    if bounds[s, i] < least:
                        break
                    scores = strata[s].scores(texts.asked[low:high])
                    at = best(scores, k, least)
                    top[i] = np.sort(np.concatenate([top[i], scores[at]]))[-k:]
                    text.append(np.full(len(at), i, np.int32))
                    doc.append(edges[s] + at)
                    score.append(scores[at])
            if text:
                text, doc, score = map(np.concatenate, (text, doc, score))
                still = score >= top[text, 0]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(text[still]), batch.column("doc_id").take(pa.array(doc[still])),
                     pa.array(score[still])], ["text", "doc_id", "score"])

    kind = index.schema["doc_id"].dataType.simpleString()
    return index.select("doc_id", "m", "terms", "counts").mapInArrow(
        search, f"text int, doc_id {kind}, score long")


def ranked_block(docs: DataFrame, texts: Texts, key: T.StructField, k: int) -> DataFrame:
    spark = docs.sparkSession
    index = settle(postings(docs, texts.terms))
    size = index.agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("length")).head()
    held = holders(index, len(texts.terms))
    weights = np.floor(1000 * np.log((2 * size["docs"] + 2) / (2 * held + 1))).astype(np.int64)
    normaliser = F.expr(f"{100 - FLAT} + ({SLOPE} * n * {size['docs']}L) div {max(size['length'], 1)}L")
    placed = (index.where(F.size("terms") > 0).withColumn("m", normaliser)
              .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "m", "doc_id")
              .sortWithinPartitions("m", "doc_id"))
    order = Window.partitionBy("text").orderBy(F.desc("score"), "doc_id")
    found = (visited(placed, texts, weights, k).withColumn("rank", F.row_number().over(order))
             .where(F.col("rank") <= k))
    names = spark.createDataFrame(list(enumerate(texts.ids)), T.StructType(
        [T.StructField("text", T.IntegerType()), T.StructField(key.name, key.dataType)]))
    return settle(found.join(names, "text").select(key.name, "rank", "doc_id", "score"))


def ranked(docs: DataFrame, texts: DataFrame, key: str, k: int = 50) -> DataFrame:
    """The ``k`` documents that score highest for every text: ``key, rank, doc_id, score``.

    ``docs`` has ``doc_id`` and ``text``, ``texts`` has ``key`` and ``text``.  A document's score
    adds up over the text's different terms, rare ones weighing more, repeated ones counting less
    and less, and long documents needing more of them.  Equal scores are ranked by ``doc_id``.
    Null texts hold no terms.  Texts with one key are one text, repeated documents are several;
    a text that matches nothing has no rows.
    """
    found = [ranked_block(docs, block, texts.schema[key], k) for block in blocks(asked_terms(texts, key))]
    kind = docs.schema["doc_id"].dataType
    nothing = docs.sparkSession.createDataFrame([], T.StructType(
        [texts.schema[key], T.StructField("rank", T.IntegerType()), T.StructField("doc_id", kind),
         T.StructField("score", T.LongType())]))
    return reduce(DataFrame.union, found) if found else nothing
