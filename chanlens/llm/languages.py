"""The language of a text from averaged subword embeddings.

Subwords are short byte runs of lower-cased words, word ends included, hashed into a fixed number
of buckets.  A bucket has a small vector, a text the average of its subwords' vectors, and a
linear softmax turns that into a probability per language.  Vectors and softmax are learned
together by stochastic gradient descent.  Documents kept from that then scale the probabilities to
how often they are right, and set the score below which a prediction should be rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlens.llm.arrays import Part, text_parts
from chanlens.llm.quality import held_out

BUCKETS = 1 << 15
SIZES = (3, 4)
DIMENSIONS = 8
TRAINING_ROWS = 2_000
WINDOW = 1 << 16
UNKNOWN = "und"


class Subwords:
    """Cuts all texts of a part into hashed subwords."""

    def __init__(self) -> None:
        self.code = np.arange(256, dtype=np.uint32)
        self.code[:128] = 0
        letters = np.arange(ord("a"), ord("z") + 1)
        self.code[letters] = self.code[letters - 32] = letters

    def read(self, part: Part) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Buckets and their rows, a window of the part at a time, rows in order.

        A word end counts as one letter, 0.  Every text gets one in front, so none runs into the
        next.  A subword has word ends at its own ends only.
        """
        rows = np.repeat(np.arange(part.stop - part.first), np.diff(part.offsets) + 1)
        codes = np.zeros(len(rows) + max(SIZES), np.uint32)
        codes[np.arange(len(part.data)) + np.repeat(np.arange(1, part.stop - part.first + 1),
                                                    np.diff(part.offsets))] = self.code[part.data]
        for low in range(0, len(rows), WINDOW):
            row = rows[low:low + WINDOW]
            at = codes[low:low + WINDOW + max(SIZES)]
            for size in SIZES:
                gram, inner = np.full(len(row), size, np.uint32), np.ones(len(row), bool)
                for k in range(size):
                    letter = at[k:k + len(row)]
                    gram = gram * np.uint32(0x9E3779B1) + letter
                    if 0 < k < size - 1:
                        inner &= letter > 0
                gram = (gram ^ (gram >> np.uint32(15))) * np.uint32(0x85EBCA77)
                yield (gram[inner] >> np.uint32(32 - BUCKETS.bit_length() + 1)).astype(np.int32), row[inner]


def sums_by_row(values: np.ndarray, row: np.ndarray, total: np.ndarray) -> None:
    """Add ``values`` to the rows of ``total`` they belong to; ``row`` is in order."""
    if len(row):
        first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
        total[row[first]] += np.add.reduceat(values, first, axis=0)


class LanguageModel(NamedTuple):
    """Languages, subword vectors, softmax weights, their scale, and the least score to trust."""

    languages: list[str]
    vectors: np.ndarray
    weights: np.ndarray
    scale: float
    least: float

    def chances(self, subwords: Subwords, part: Part) -> np.ndarray:
        """The probability of every language for each text of a part."""
        total = np.zeros((part.stop - part.first, self.vectors.shape[1] + 1))
        for bucket, row in subwords.read(part):
            sums_by_row(np.take(self.vectors, bucket, axis=0), row, total[:, :-1])
            total[:, -1] += np.bincount(row, minlength=len(total))
        return softmax(self.scale * (total[:, :-1] / np.maximum(total[:, -1:], 1)) @ self.weights)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def descend(bags: list[tuple[np.ndarray, np.ndarray]], y: np.ndarray, languages: int, epochs: int = 12,
            batch: int = 32, rate: float = 10.0, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Learn vectors and softmax weights from bags of (bucket, share of the text).

    A text's step is spread over its many subwords, hence the high learning rate.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 1 / np.sqrt(DIMENSIONS), (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = np.zeros((DIMENSIONS, languages))
    steps = epochs * -(-len(bags) // batch)
    for step in range(steps):
        if step % -(-len(bags) // batch) == 0:
            order = rng.permutation(len(bags))
        chosen, order = order[:batch], order[batch:]
        bucket, share = (np.concatenate([bags[i][k] for i in chosen]) for k in (0, 1))
        doc = np.repeat(np.arange(len(chosen)), [len(bags[i][0]) for i in chosen])
        mean = np.zeros((len(chosen), DIMENSIONS))
        sums_by_row(vectors[bucket] * share[:, None], doc, mean)
        error = softmax(mean @ weights)
        error[np.arange(len(chosen)), y[chosen]] -= 1
        pace = rate * (1 - step / steps)
        back = (error @ weights.T).astype(np.float32)
        weights -= pace * mean.T @ error / len(chosen)
        for k in range(DIMENSIONS):
            vectors[:, k] -= pace * np.bincount(bucket, share * back[doc, k], BUCKETS)
    return vectors, weights


def calibrated(logits: np.ndarray, y: np.ndarray, errors: float = 0.01) -> tuple[float, float]:
    """The scale at which ``logits`` fit the labels best, and the least score to trust.

    Among these texts at most the share ``errors`` of the predictions with that score or more is
    wrong; it is 1 if even the surest ones err more often.
    """
    if not len(y):
        return 1.0, 0.5
    # As if one text more had each wrong language: without errors any scale would do.
    target = np.full(logits.shape, 1 / len(y))
    target[np.arange(len(y)), y] = 1
    scales = np.geomspace(0.05, 20, 60)
    loss = [-(target * np.log(softmax(s * logits) + 1e-12)).sum() for s in scales]
    scale = float(scales[int(np.argmin(loss))])
    chance = softmax(scale * logits)
    score, wrong = chance.max(axis=1), chance.argmax(axis=1) != y
    order = np.argsort(-score)
    last_of_equals = np.append(np.diff(score[order]) < 0, True)
    good = np.flatnonzero(last_of_equals & (np.cumsum(wrong[order]) <= errors * np.arange(1, len(y) + 1)))
    return scale, float(score[order[good[-1]]]) if len(good) else 1.0


def train(docs: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit the model on about ``rows`` documents with a ``lang``, as many of each language.

    The sample is drawn by a hash of the id; languages with fewer documents give all they have.
    Held-out documents, null texts and null languages take no part.  A fifth of the sample
    calibrates the scores.
    """
    known = docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(counts)
    quota = rows / max(len(languages), 1)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, DIMENSIONS), np.float32), np.zeros((DIMENSIONS, 0)), 1.0, 1.0)
    shares = F.map_from_arrays(F.array(*map(F.lit, languages)),
                               F.array(*[F.lit(int(1_000_000 * quota / max(counts[x], quota))) for x in languages]))
    picked = known.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < shares[F.col("lang")])

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = Subwords()
        for batch in batches:
            for part in text_parts(batch.column("text")):
                size = part.stop - part.first
                found = [row.astype(np.int64) * BUCKETS + bucket for bucket, row in subwords.read(part)]
                key, times = np.unique(np.concatenate(found), return_counts=True)
                row = key // BUCKETS
                share = times / np.maximum(np.bincount(row, times, size), 1)[row]
                ends = pa.array(np.searchsorted(row, np.arange(size + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").slice(part.first, size),
                     pa.ListArray.from_arrays(ends, pa.array((key % BUCKETS).astype(np.int32))),
                     pa.ListArray.from_arrays(ends, pa.array(share.astype(np.float32)))],
                    ["lang", "buckets", "shares"])

    sample = picked.select("lang", "text").mapInArrow(
        bags, "lang string, buckets array<int>, shares array<float>").toPandas()
    sample = sample[sample["buckets"].str.len() > 0]
    y = np.searchsorted(languages, sample["lang"].to_numpy(str)) if len(sample) else np.zeros(0, int)
    found = list(zip(sample["buckets"], sample["shares"]))
    test = np.arange(len(found)) % 5 == 4
    vectors, weights = descend([bag for bag, t in zip(found, test) if not t], y[~test], len(languages))
    means = np.array([share @ vectors[bucket] for (bucket, share), t in zip(found, test) if t])
    scale, least = calibrated(means.reshape(-1, DIMENSIONS) @ weights, y[test])
    return LanguageModel(languages, vectors, weights, scale, least)


def identified(rows: DataFrame, model: LanguageModel) -> DataFrame:
    """``row, lang, score, sure`` from ``row, text``.

    ``lang`` is the likeliest language and ``score`` its probability; ``sure`` says whether that
    reaches the least score to trust.  A text that is null or has no letter is ``und`` with score 0,
    and so is every text if nothing was learned.
    """
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, names = Subwords(), pa.array([*model.languages, UNKNOWN])
        for batch in batches:
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False).astype(bool)
            best, score = np.full(len(lettered), len(model.languages)), np.zeros(len(lettered))
            for part in text_parts(batch.column("text")) if model.languages else ():
                chance = model.chances(subwords, part)
                best[part.first:part.stop], score[part.first:part.stop] = chance.argmax(axis=1), chance.max(axis=1)
            best[~lettered], score[~lettered] = len(model.languages), 0
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), names.take(pa.array(best)), pa.array(score),
                 pa.array((score >= model.least) & (best < len(model.languages)))], ["row", "lang", "score", "sure"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.select("row", "text", lettered.alias("lettered")).mapInArrow(
        name, f"row {kind}, lang string, score double, sure boolean")
