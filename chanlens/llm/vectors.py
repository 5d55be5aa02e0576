"""Clean vector columns shared by the search and the near-duplicate join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` of the vectors that can be compared.

    Left out are null ids, null and empty vectors, and vectors with null or non-finite components.
    Vectors of several lengths may remain; only those of equal length can be compared.  Rows that
    repeat an id count once, with the least vector.
    """
    value = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where("vec_id is not null").select("vec_id", value.alias("vector"))
            .where(F.coalesce(finite, F.lit(False)) & (F.size("vector") > 0))
            .groupBy("vec_id").agg(F.min("vector").alias("vector")))


def of_one_length(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in parts whose vectors are equally long."""
    for batch in batches:
        sizes = pc.list_value_length(batch.column("vector")).to_numpy(zero_copy_only=False)
        for size in np.unique(sizes):
            yield batch.filter(pa.array(sizes == size))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column of equal lengths as rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy()
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 0), values.dtype)
