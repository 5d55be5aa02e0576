"""Reading the raw tables of a data folder, with a schema check."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """A table lacks a column the job needs, or holds it with another type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, expected: dict[str, T.DataType], table: str) -> DataFrame:
    """Fail early, on metadata alone, when required columns are missing or mistyped."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name, dtype in expected.items():
        if name not in actual:
            problems.append(f"missing column {name}")
        elif actual[name] != dtype:
            problems.append(f"column {name} is {actual[name].simpleString()}, "
                            f"expected {dtype.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df


# What a missing value may look like in exports that pass through spreadsheets and scripts.
MISSING_WORDS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
                 "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]


CSV_FORMAT = {"header": True, "escape": '"'}


def read_csv(spark: SparkSession, path: str, expected: dict[str, T.DataType],
             missing_words: bool = False, line_breaks: bool = True) -> DataFrame:
    """A CSV export with a header: names trimmed, expected columns cast to their types.

    With ``missing_words`` the usual spellings of a missing value are null; without, an
    empty text stays one.  Values that do not read as their type are null.  A field may hold
    line breaks, so one task reads a whole file; ``line_breaks=False`` promises that none does,
    and Spark splits large files.
    """
    return _typed_csv(spark.read.options(**CSV_FORMAT, multiLine=line_breaks).csv(path), expected,
                      missing_words)


def _typed_csv(raw: DataFrame, expected: dict[str, T.DataType], missing_words: bool) -> DataFrame:
    raw = raw.toDF(*(name.strip() for name in raw.columns))

    def typed(name: str) -> Column:
        text = F.coalesce(F.col(f"`{name}`"), F.lit(""))
        if missing_words:
            text = F.when(~text.isin(MISSING_WORDS), text)
        kind = expected.get(name, T.StringType())
        if isinstance(kind, T.LongType):
            text = text.try_cast("double")  # counts next to missing values are written as 3.0
        return text.try_cast(kind).alias(name)

    return raw.select(*map(typed, raw.columns))


def _missing_path(error: AnalysisException) -> bool:
    return error.getCondition() == "PATH_NOT_FOUND"


def read_table(spark: SparkSession, data_dir: str, name: str,
               expected: dict[str, T.DataType] | None = None,
               missing_words: bool = False) -> DataFrame:
    """Read one table of a data folder; with ``expected``, check its schema first.

    The table is ``name.parquet``, or else ``name.csv`` (see ``read_csv``).
    """
    try:
        df = spark.read.parquet(table_path(data_dir, name))
    except AnalysisException as error:
        if not _missing_path(error):
            raise
        df = read_csv(spark, f"{data_dir.rstrip('/')}/{name}.csv", expected or {}, missing_words)
    if expected:
        check_schema(df, expected, name)
    return df


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 expected: dict[str, T.DataType] | None = None,
                 missing_words: bool = False) -> DataFrame:
    """A table of a data folder as a file stream, with the columns of its batch read.

    Spark's file source watches folders or globs; ``[.]`` matches just this file or folder.  New
    CSV files must have the columns of those present, in their order.
    """
    source = f"{data_dir.rstrip('/')}/{name}[.]"
    try:
        schema = spark.read.parquet(table_path(data_dir, name)).schema
        return spark.readStream.schema(schema).parquet(f"{source}parquet")
    except AnalysisException as error:
        if not _missing_path(error):
            raise
    header = spark.read.options(**CSV_FORMAT).csv(f"{data_dir.rstrip('/')}/{name}.csv").columns
    schema = T.StructType([T.StructField(column, T.StringType()) for column in header])
    raw = spark.readStream.schema(schema).options(**CSV_FORMAT, multiLine=True).csv(f"{source}csv")
    return _typed_csv(raw, expected or {}, missing_words)


def read_written(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A table that a job writes: no rows as long as nothing has been written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if not _missing_path(error):
            raise
        return spark.createDataFrame([], schema)
