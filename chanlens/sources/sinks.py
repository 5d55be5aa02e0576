"""Writers for report-sized outputs and partitioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def in_one_file(df: DataFrame, *order: str) -> DataFrame:
    """All rows in one partition, sorted there: a file written from it keeps the order."""
    return df.repartition(1).sortWithinPartitions(*order)


def write_single_csv(df: DataFrame, path: str) -> None:
    """Write a small result, ordered by ``in_one_file``, as one CSV file with a header.

    Null cells are written blank.  The folder at ``path`` is replaced, so a
    rerun for the same parameters replaces the earlier output.  Only for
    report-sized results: the rows pass through one task.
    """
    (df.coalesce(1).write.mode("overwrite")
     .option("header", True).option("nullValue", "").option("emptyValue", "")
     .csv(path))


def clustered(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Group rows by their output partition before a partitioned write.

    Uses Spark's ``rebalance`` hint: rows of a partition meet in the same task,
    so each output partition gets a few files rather than one per task, and
    adaptive execution splits a hot partition over several tasks and merges
    small ones.
    """
    return df.hint("rebalance", *partition_by)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> None:
    """Write a Parquet table; a partitioned table is clustered by its partitions first."""
    writer_df = clustered(df, partition_by) if partition_by else df
    writer = writer_df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
