"""Carry whole rows through an operator, whatever their columns are called."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` as one struct column ``row``, so new names cannot clash."""
    return docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row"))


def unpacked(rows: DataFrame, text: Column | None = None) -> DataFrame:
    """The columns of ``row`` again, with ``text`` replaced and ``n_chars``, if any, recounted."""
    row = F.col("row")
    if text is not None:
        row = row.withField("text", text)
        if "n_chars" in rows.schema["row"].dataType.names:
            kind = rows.schema["row"].dataType["n_chars"].dataType
            row = row.withField("n_chars", F.length(text).cast(kind))
    return rows.select(row.alias("row")).select("row.*")
