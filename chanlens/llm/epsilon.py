"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors are turned onto their leading principal axes, with the length of what the axes leave
over as one more coordinate, and sorted by the cells of a grid whose width is the largest distance
of a link.  Consecutive vectors form intervals, each with the bounding boxes of its parts.  Two
intervals meet only if some of their boxes are near enough for a link.  They are compared by
halving them recursively, and parts whose boxes lie further apart than that are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlens.llm.graph import components, settle
from chanlens.llm.vectors import matrix, of_one_length, usable

COSINE = 0.95
AXES = 6
INTERVAL = 8_192
LEAF = 512
BOXES = pa.list_(pa.struct([("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64()))]))


def principal_axes(units: DataFrame, axes: int = AXES) -> np.ndarray:
    """The leading principal axes of all vectors, from sums of their products."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            x = unit(matrix(batch.column("vector")))
            x = np.concatenate([x, np.ones((len(x), 1))], axis=1)
            total = total + x.T @ x
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    sums = (units.select("vector").mapInArrow(products, "cell long, value double")
            .groupBy("cell").agg(F.sum("value").alias("value")).toPandas().sort_values("cell"))
    size = int(round(len(sums) ** 0.5))
    table = sums["value"].to_numpy().reshape(size, size)
    if size < 2:
        return np.zeros((0, axes))
    mean = table[-1, :-1] / table[-1, -1]
    return np.linalg.eigh(table[:-1, :-1] / table[-1, -1] - np.outer(mean, mean))[1][:, ::-1][:, :axes]


def placed(x: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Coordinates that are never further apart than the vectors: along the axes, and the rest."""
    along = x @ axes
    rest = np.sqrt(((x - along @ axes.T) ** 2).sum(axis=1, keepdims=True))
    return np.concatenate([along, rest], axis=1)


def unit(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.float64)
    x = x / np.maximum(np.abs(x).max(axis=1, keepdims=True), 1e-300) if x.size else x
    return x / np.sqrt((x ** 2).sum(axis=1, keepdims=True))


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Two vectors of equal length are linked if their cosine, in double precision, is at least
    ``cosine``.
    ``n_links`` counts direct links, ``component_id`` is the smallest id reachable over links,
    and ``kept`` marks that vector.  Zero vectors and those that ``vectors.usable`` leaves out
    link with nothing; rows that repeat an id share its result.
    """
    width = float(np.sqrt(2 - 2 * cosine))
    units = usable(vectors).where(F.exists("vector", lambda x: x != 0))
    spark, size = vectors.sparkSession, F.size("vector")
    usual = units.agg(F.mode(size, True)).head()[0] or 0
    leading = principal_axes(units.where(size == usual))

    def axes(x: np.ndarray) -> np.ndarray:
        """The principal axes of the usual length; vectors of any other keep their first ones."""
        return leading if x.shape[1] == usual else np.eye(x.shape[1])[:, :AXES]

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in of_one_length(batches):
            x = unit(matrix(batch.column("vector")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"),
                 pa.array(np.full(len(x), x.shape[1], np.int32)),
                 pa.array(list(np.floor(placed(x, axes(x)) / width).astype(np.int32)), pa.list_(pa.int32()))],
                ["vec_id", "vector", "size", "cells"])

    def intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = None
        for batch in of_one_length(batches):
            if table and table.column("size")[0] != batch.column("size")[0]:
                yield interval(table)
                table = None
            table = pa.concat_tables([*([table] if table else []), pa.Table.from_batches([batch])])
            while len(table) >= INTERVAL:
                yield interval(table.slice(0, INTERVAL))
                table = table.slice(INTERVAL)
        if table:
            yield interval(table)

    def interval(table: pa.Table) -> pa.RecordBatch:
        ids, x = table.column("vec_id").to_numpy(), unit(matrix(table.column("vector")))
        at, parts = placed(x, axes(x)), np.arange(0, len(x), LEAF)
        boxes = [{"low": low, "high": high} for low, high in
                 zip(np.minimum.reduceat(at, parts).tolist(), np.maximum.reduceat(at, parts).tolist())]
        return pa.RecordBatch.from_arrays(
            [pa.array([int(ids.min())]), pa.array([x.shape[1]], pa.int32()), pa.array([boxes], BOXES),
             pa.array([ids.tobytes()], pa.binary()), pa.array([x.tobytes()], pa.binary())],
            ["name", "size", "boxes", "ids", "vectors"])

    ordered = units.mapInArrow(cells, "vec_id long, vector array<double>, size int, cells array<int>")
    parts = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")),
                       -(-units.count() // INTERVAL)))
    order = ("size", "cells", "vec_id")
    blocks = settle(ordered.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(
        intervals, "name long, size int, boxes array<struct<low:array<double>,high:array<double>>>,"
                   " ids binary, vectors binary"))
    boxes = blocks.select("name", "size", F.explode("boxes").alias("box"))
    pairs = near_intervals(boxes.select("name", "size", "box.low", "box.high"), width)
    sides = pairs.select("one", "two", F.explode(F.array_distinct(F.array("one", "two"))).alias("name"))

    def join(table: pa.Table) -> pa.Table:
        names = table.column("name").to_numpy()
        pair = table.column("one")[0].as_py(), table.column("two")[0].as_py()
        sides = []
        for name in pair:
            at = int(np.flatnonzero(names == name)[0])
            ids = np.frombuffer(table.column("ids")[at].as_buffer(), np.int64)
            x = np.frombuffer(table.column("vectors")[at].as_buffer(), np.float64).reshape(len(ids), -1)
            sides.append((ids, x, placed(x, axes(x))))
        return linked(*sides, pair[0] == pair[1], cosine, width)

    found = settle(sides.join(blocks.select("name", "ids", "vectors"), "name").groupBy("one", "two")
                   .applyInArrow(join, "vec_id long, links long, root long"))
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    return (vectors.select("vec_id").join(links, "vec_id", "left")
            .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def near_intervals(boxes: DataFrame, width: float) -> DataFrame:
    """``one, two``: pairs of intervals (also with itself) with boxes at most ``width`` apart.

    An interval has one row per box.  Boxes of vectors of one length meet through the grid cells
    that they span on the first axis.
    """
    cell = F.explode(F.sequence(F.floor(F.col("low")[0] / width).cast("int"),
                                F.floor(F.col("high")[0] / width).cast("int") + 1))
    near = F.explode(F.sequence(F.floor(F.col("low")[0] / width).cast("int"),
                                F.floor(F.col("high")[0] / width).cast("int") + 1))
    one = boxes.select("size", F.col("name").alias("one"), F.col("low").alias("l1"), F.col("high").alias("h1"),
                       cell.alias("cell"))
    two = boxes.select("size", F.col("name").alias("two"), F.col("low").alias("l2"), F.col("high").alias("h2"),
                       near.alias("cell"))
    gap = F.expr("aggregate(arrays_zip(l1, h1, l2, h2), 0D, (s, x) ->"
                 " s + power(greatest(0D, x.l1 - x.h2, x.l2 - x.h1), 2))")
    return (one.join(two, ["size", "cell"]).where("one <= two").where(gap <= width ** 2 + 1e-9)
            .select("one", "two").distinct())


def linked(left: tuple, right: tuple, same: bool, cosine: float, width: float) -> pa.Table:
    """Links per vector of two intervals, and for each a smaller one that it hangs together with."""
    n = len(left[0])
    ids = left[0] if same else np.concatenate([left[0], right[0]])
    offset = 0 if same else n
    links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))

    def root(at: np.ndarray) -> np.ndarray:
        while (label[at] != at).any():
            at = label[at]
        return at

    def visit(a: slice, b: slice) -> None:
        one, two = left[2][a], right[2][b]
        gap = np.maximum(0, np.maximum(one.min(0) - two.max(0), two.min(0) - one.max(0)))
        if (gap ** 2).sum() > width ** 2 + 1e-9 or same and b.start < a.start:
            return
        if max(len(one), len(two)) > LEAF:
            for x in halves(a):
                for y in halves(b):
                    visit(x, y)
            return
        near = left[1][a] @ right[1][b].T >= cosine
        if same and a == b:
            np.fill_diagonal(near, False)
        i, j = np.nonzero(near)
        if not len(i):
            return
        links[a] += near.sum(axis=1)
        if not same or a != b:
            links[offset + b.start:offset + b.stop] += near.sum(axis=0)
        i, j = i + a.start, j + b.start + offset
        while True:
            r, s = root(i), root(j)
            apart = r != s
            if not apart.any():
                return
            np.minimum.at(label, np.maximum(r, s)[apart], np.minimum(r, s)[apart])
            i, j = i[apart], j[apart]

    visit(slice(0, n), slice(0, len(right[0])))
    at = np.flatnonzero(links)
    return pa.table({"vec_id": pa.array(ids[at]), "links": pa.array(links[at]),
                     "root": pa.array(ids[root(at)])})


def halves(part: slice) -> list[slice]:
    """The two halves of an interval longer than a leaf, or the interval itself."""
    if part.stop - part.start <= LEAF:
        return [part]
    middle = part.start + LEAF * -(-(part.stop - part.start) // (2 * LEAF))
    return [slice(part.start, middle), slice(middle, part.stop)]
