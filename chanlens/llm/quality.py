"""Document quality as a generalised additive model with pairwise interactions.

The model is a sum of lookup tables: one per feature and one for each of a few feature pairs,
learned by boosting shallow trees on one feature after the other.  A score is a handful of
table additions on numpy arrays.  Features describe the text alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanlens.llm.arrays import Part, WordReader, grams, text_parts
from chanlens.llm.rows import packed, unpacked

FEATURES = ["log_words", "word_length", "upper", "digits", "marks", "symbols", "line_breaks",
            "distinct_words", "distinct_runs", "distinct_lines"]
TRAINING_ROWS = 40_000
ACCEPTED = 0.3


class Measurer:
    """Computes the features of all texts of a part at once."""

    def __init__(self) -> None:
        self.words, self.lines = WordReader(), WordReader(b"\n")
        groups = [range(65, 91), range(48, 58), b".,;:?!'\"()-", b"#$%&*+/<=>@[\\]^_`{|}~", b"\n"]
        self.group = np.zeros((len(groups), 256), bool)
        for k, members in enumerate(groups):
            self.group[k, list(members)] = True

    def measure(self, part: Part) -> np.ndarray:
        rows, size = part.stop - part.first, np.maximum(np.diff(part.offsets), 1)
        words, lines = self.words.read(part), self.lines.read(part)
        count = np.bincount(words.row, minlength=rows)
        length = np.bincount(words.row, words.end - words.start, rows)
        out = [np.log1p(count), length / np.maximum(count, 1)]
        for group in self.group:
            total = np.concatenate([[0], np.cumsum(group[part.data], dtype=np.int32)])
            out.append((total[part.offsets[1:]] - total[part.offsets[:-1]]) / size)
        runs, at = grams(words, 5)
        for hashes, row in ((words.hash, words.row), (runs, words.row[at]), (lines.hash, lines.row)):
            out.append(distinct_share(hashes, row, rows))
        return np.stack(out, axis=1).astype(np.float32)


def distinct_share(hashes: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Different values per row over all values of the row; 1 for a row without any."""
    key = (row.astype(np.uint64) << np.uint64(42)) | (hashes >> np.uint64(22))
    key.sort()
    fresh = np.ones(len(key), bool)
    fresh[1:] = key[1:] != key[:-1]
    different = np.bincount((key[fresh] >> np.uint64(42)).astype(np.int64), minlength=rows)
    return np.where(different, different / np.maximum(np.bincount(row, minlength=rows), 1), 1)


class AdditiveModel(NamedTuple):
    """Bin edges and a table per feature, tables for feature pairs, and the starting score."""

    start: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of good quality for each row of features."""
        bins = [np.searchsorted(e, x[:, k], "right") for k, e in enumerate(self.edges)]
        total = self.start + sum(table[b] for table, b in zip(self.tables, bins))
        for i, j, table in self.pairs:
            total = total + table[bins[i], bins[j]]
        return 1 / (1 + np.exp(-total))


def fit_additive_model(x: np.ndarray, y: np.ndarray, cycles: int = 150, pairs: int = 5,
                       bins: int = 32, rate: float = 0.1) -> AdditiveModel:
    """Learn the tables from features ``x`` and labels ``y`` (0 or 1).

    Without rows of both kinds every score is the smoothed share of ones.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    edges = [np.unique(np.quantile(x[:, k], np.linspace(0, 1, bins + 1)[1:-1])) if len(y)
             else np.zeros(0) for k in range(x.shape[1])]
    place = [np.searchsorted(e, x[:, k], "right") for k, e in enumerate(edges)]
    sizes = [len(e) + 1 for e in edges]
    tables = [np.zeros(n) for n in sizes]
    total = np.full(len(y), np.log(share / (1 - share)))
    start = float(np.log(share / (1 - share)))
    if len(np.unique(y)) < 2:
        return AdditiveModel(start, edges, tables, [])

    def slopes(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return np.bincount(at, y - chance, size), np.bincount(at, chance * (1 - chance), size)

    for _ in range(cycles):
        for k, at in enumerate(place):
            step = rate * small_tree(*slopes(at, sizes[k]))
            tables[k] += step
            total += step[at]
    gains = {}
    for i, j in combinations(range(len(edges)), 2):
        slope, weight = slopes(place[i] * sizes[j] + place[j], sizes[i] * sizes[j])
        gains[i, j] = quadrants(slope.reshape(sizes[i], -1), weight.reshape(sizes[i], -1))[0]
    chosen = [(i, j, np.zeros((sizes[i], sizes[j])))
              for i, j in sorted(gains, key=gains.get, reverse=True)[:pairs]]
    for _ in range(cycles // 3):
        for i, j, table in chosen:
            slope, weight = slopes(place[i] * sizes[j] + place[j], table.size)
            step = rate * quadrants(slope.reshape(table.shape), weight.reshape(table.shape))[1]
            table += step
            total += step[place[i], place[j]]
    return AdditiveModel(start, edges, tables, chosen)


def small_tree(slope: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """Newton steps per bin of a tree over ordered bins, split greedily into ``leaves``."""
    def value(s, w):
        return s * s / (w + 1)

    cuts = [0, len(slope)]
    for _ in range(leaves - 1):
        best = (1e-9, 0)
        for low, high in zip(cuts[:-1], cuts[1:]):
            s, w = np.cumsum(slope[low:high]), np.cumsum(weight[low:high])
            if high - low > 1:
                gain = value(s[:-1], w[:-1]) + value(s[-1] - s[:-1], w[-1] - w[:-1]) - value(s[-1], w[-1])
                best = max(best, (gain.max(), low + 1 + int(gain.argmax())))
        if not best[1]:
            break
        cuts = sorted([*cuts, best[1]])
    first = np.array(cuts[:-1])
    leaf = np.add.reduceat(slope, first) / (np.add.reduceat(weight, first) + 1)
    return np.repeat(leaf, np.diff(cuts))


def quadrants(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree with one cut on each axis: its gain, and its Newton step per cell."""
    s, w = (np.pad(a.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for a in (slope, weight))
    corners = [lambda a: a, lambda a: a[:, -1:] - a, lambda a: a[-1:] - a,
               lambda a: a[-1:, -1:] - a[:, -1:] - a[-1:] + a]
    parts = [(c(s), c(w)) for c in corners]
    gain = sum(a * a / (b + 1) for a, b in parts)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    step = np.zeros_like(slope)
    areas = [np.s_[:i, :j], np.s_[:i, j:], np.s_[i:, :j], np.s_[i:, j:]]
    for area, (a, b) in zip(areas, parts):
        step[area] = a[i, j] / (b[i, j] + 1)
    return float(gain[i, j] - s[-1, -1] ** 2 / (w[-1, -1] + 1)), step


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents that training never sees; also for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit the model on about ``rows`` labelled documents, all of them if there are fewer.

    ``labels`` has ``doc_id`` and ``quality``; null labels are ignored, repeated ones count once.
    The sample is drawn by a hash of the id, and held-out documents take no part.
    """
    known = (labels.where("quality is not null").where(~held_out(F.col("doc_id")))
             .select("doc_id", F.col("quality").cast("double").alias("quality")).distinct())
    share = rows / max(known.count(), rows)
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measurer = Measurer()
        for batch in batches:
            for part in text_parts(batch.column("text")):
                x = measurer.measure(part)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(part.first, len(x)),
                     pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(
                         pa.list_(pa.float32()))], ["doc_id", "x"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    measured = (docs.select("doc_id", "text").where(~held_out(F.col("doc_id")))
                .mapInArrow(measure, f"doc_id {kind}, x array<float>"))
    table = measured.join(picked, "doc_id").select("x", "quality").toPandas()
    x = np.array(table["x"].tolist(), np.float32).reshape(-1, len(FEATURES))
    return fit_additive_model(x, table["quality"].to_numpy(float))


def scored(rows: DataFrame, model: AdditiveModel) -> DataFrame:
    """``row, score`` from ``row, text``; the empty text stands for a null one."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measurer = Measurer()
        for batch in batches:
            values = [model.score(measurer.measure(p)) for p in text_parts(batch.column("text"))]
            if values:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), pa.array(np.concatenate(values), pa.float64())],
                    ["row", "score"])

    return rows.select("row", "text").mapInArrow(
        score, f"row {rows.schema['row'].dataType.simpleString()}, score double")


def accepted(docs: DataFrame, model: AdditiveModel, least: float = ACCEPTED) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, all columns as they were."""
    rows = packed(docs).withColumn("text", F.col("row.text"))
    return unpacked(scored(rows, model).where(F.col("score") >= least))
