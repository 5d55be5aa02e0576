"""The six sales exports, each read by its own schema into one conformed fact table.

Conformed columns (one row per export row, repeats kept):

    vertical, order_id, sold_at (timestamp_ntz), day (date), tag, code (lower-cased,
    never trimmed), discount, units, utm, sales_channel, status

plus the side columns a few jobs use: phone, new_user, fulfilled and raw_time (the
export's time as text).  Column pruning keeps unused ones out of the scan.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanlens.functions.text import local_time, text_day
from chanlens.sources.sinks import clustered
from chanlens.profiles import PROFILES, VERTICALS
from chanlens.sources.tables import check_schema, read_csv, read_table

S, D, L, B, TS = T.StringType(), T.DoubleType(), T.LongType(), T.BooleanType(), T.TimestampNTZType()

# Columns (and types) each export must carry.
EXPORT_SCHEMAS: dict[str, dict[str, T.DataType]] = {
    "hotel": {"booking_id": S, "registered_date": TS, "tag": S, "discount_code": S,
              "discount_code_value": D, "utm_campaign": S, "channel": S, "room_nights": D,
              "mobile": S},
    "flight": {"invoice_id": S, "created_date": TS, "discount_code_tag": S, "discount_code": S,
               "discount_amount": D, "ticket_count": L, "utm_campaign": S, "channel": S,
               "invoice_status": S, "mobile": S, "is_new_user_total": B},
    "bus": {"book_id": S, "pay_at": TS, "discount_code_tag": S, "discount_code": S,
            "discount_amount": D, "number_of_seats_per_book": L, "utm_tag": S,
            "ticket_status": S},
    "int_flight": {"refrence_no": S, "booking_date": TS, "discount_code_tag": S,
                   "discount_name": S, "order_voucher_amount": D, "phone_number": S},
    "int_hotel": {"booking_id": S, "registered_date": TS, "tag": S, "discount_code": S,
                  "discount_value": D, "room_nights": D, "channel": S, "mobile": S,
                  "fulfilled": B},
    "train": {"order_id": S, "paid_at": S, "discount_code": S, "discount_price": D,
              "empty_seat_fraction_per_route": D, "mobile_number": S},
}

# Export column behind each conformed column; None means the export has no such field.
#            order_id       sold_at            tag                  code             discount
#            units                       utm            sales_channel status            phone
#            new_user             fulfilled
EXPORT_COLUMNS: dict[str, dict[str, str | None]] = {
    "hotel": dict(order_id="booking_id", sold_at="registered_date", tag="tag",
                  code="discount_code", discount="discount_code_value", units="room_nights",
                  utm="utm_campaign", sales_channel="channel", status=None, phone="mobile",
                  new_user=None, fulfilled=None),
    "flight": dict(order_id="invoice_id", sold_at="created_date", tag="discount_code_tag",
                   code="discount_code", discount="discount_amount", units="ticket_count",
                   utm="utm_campaign", sales_channel="channel", status="invoice_status",
                   phone="mobile", new_user="is_new_user_total", fulfilled=None),
    "bus": dict(order_id="book_id", sold_at="pay_at", tag="discount_code_tag",
                code="discount_code", discount="discount_amount",
                units="number_of_seats_per_book", utm="utm_tag", sales_channel=None,
                status="ticket_status", phone=None, new_user=None, fulfilled=None),
    "int_flight": dict(order_id="refrence_no", sold_at="booking_date", tag="discount_code_tag",
                       code="discount_name", discount="order_voucher_amount", units=None,
                       utm=None, sales_channel=None, status=None, phone="phone_number",
                       new_user=None, fulfilled=None),
    "int_hotel": dict(order_id="booking_id", sold_at="registered_date", tag="tag",
                      code="discount_code", discount="discount_value", units="room_nights",
                      utm=None, sales_channel="channel", status=None, phone="mobile",
                      new_user=None, fulfilled="fulfilled"),
    "train": dict(order_id="order_id", sold_at="paid_at", tag=None, code="discount_code",
                  discount="discount_price", units=None, utm=None, sales_channel=None,
                  status=None, phone="mobile_number", new_user=None, fulfilled=None),
}

CONFORMED_COLUMNS = ("vertical", "order_id", "sold_at", "day", "tag", "code", "discount",
                     "units", "utm", "sales_channel", "status")
SIDE_COLUMNS = ("phone", "new_user", "fulfilled", "raw_time")

_TYPES = dict(order_id=S, sold_at=TS, day=T.DateType(), tag=S, code=S, discount=D, units=D,
              utm=S, sales_channel=S, status=S, phone=S, new_user=B, fulfilled=B, raw_time=S)


def _typed_null(name: str) -> Column:
    return F.lit(None).cast(_TYPES[name])


def _no_nan(c: Column) -> Column:
    """Exports write missing numbers as NaN or null; both become null."""
    return F.nanvl(c, F.lit(None).cast("double"))


def conform_export(df: DataFrame, vertical: str) -> DataFrame:
    """Rename one export's columns to the conformed names and derive day and units."""
    check_schema(df, EXPORT_SCHEMAS[vertical], PROFILES[vertical].table)
    src = EXPORT_COLUMNS[vertical]

    def pick(name: str) -> Column:
        return F.col(src[name]).cast(_TYPES[name]) if src[name] else _typed_null(name)

    if vertical == "train":
        sold_at = local_time(F.col("paid_at"))
        day = text_day(F.col("paid_at"))
        raw_time = F.col("paid_at")
        units = 1 + F.coalesce(F.col("empty_seat_fraction_per_route"), F.lit(0.0))
    else:
        sold_at = F.col(src["sold_at"])
        day = sold_at.cast("date")
        raw_time = F.date_format(sold_at, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        units = F.lit(1.0) if vertical == "int_flight" else F.col(src["units"]).cast("double")

    return df.select(
        F.lit(vertical).alias("vertical"),
        pick("order_id").alias("order_id"),
        sold_at.alias("sold_at"),
        day.alias("day"),
        pick("tag").alias("tag"),
        F.lower(F.col(src["code"])).alias("code"),
        _no_nan(pick("discount")).alias("discount"),
        _no_nan(units.cast("double")).alias("units"),
        pick("utm").alias("utm"),
        pick("sales_channel").alias("sales_channel"),
        pick("status").alias("status"),
        pick("phone").alias("phone"),
        pick("new_user").alias("new_user"),
        pick("fulfilled").alias("fulfilled"),
        raw_time.alias("raw_time"),
    )


def read_export(spark: SparkSession, data_dir: str, vertical: str) -> DataFrame:
    """Read and conform one product line's export."""
    table = read_table(spark, data_dir, PROFILES[vertical].table, EXPORT_SCHEMAS[vertical],
                       missing_words=True)
    return conform_export(table, vertical)


def read_csv_export(spark: SparkSession, csv_dir: str, vertical: str,
                    line_breaks: bool = True) -> DataFrame:
    """Read and conform one product line's export from its CSV file, or folder of files."""
    profile = PROFILES[vertical]
    table = read_csv(spark, f"{csv_dir.rstrip('/')}/{profile.table}.csv", EXPORT_SCHEMAS[vertical],
                     missing_words=True, line_breaks=line_breaks)
    return conform_export(table, vertical)


def read_exports(spark: SparkSession, data_dir: str,
                 verticals: Iterable[str] = VERTICALS) -> DataFrame:
    """All requested exports as one conformed table (union by name)."""
    return reduce(DataFrame.unionByName, [read_export(spark, data_dir, v) for v in verticals])


def read_csv_exports(spark: SparkSession, csv_dir: str, line_breaks: bool = True) -> DataFrame:
    """The six exports as one conformed table, from CSV files named after their tables."""
    return reduce(DataFrame.unionByName,
                  [read_csv_export(spark, csv_dir, v, line_breaks) for v in VERTICALS])


def sales_rejects(conformed: DataFrame) -> DataFrame:
    """Conformed rows that cannot take part in the report: no order id, no readable day."""
    no_id = F.col("order_id").isNull()
    no_day = F.col("day").isNull()
    return conformed.where(no_id | no_day).select(
        "vertical", "order_id", "raw_time",
        F.when(no_id & no_day, "both").when(no_id, "order_id").otherwise("time").alias("reason"),
    )


def write_conformed(conformed: DataFrame, path: str, rejects_path: str | None = None,
                    max_records_per_file: int = 5_000_000) -> DataFrame:
    """Write the conformed table partitioned by vertical and day; returns all rows written.

    Rows without a readable day cannot be placed in a day partition; they go to
    ``rejects_path``, by default ``path`` with ``-rejects`` added.  Rows are clustered by
    their partition first, so each (vertical, day) gets a few files.
    """
    rejects_path = rejects_path or f"{path.rstrip('/')}-rejects"
    rows = conformed.select(*CONFORMED_COLUMNS)
    (clustered(rows.where(F.col("day").isNotNull()), ["vertical", "day"])
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .option("maxRecordsPerFile", max_records_per_file)
     .partitionBy("vertical", "day")
     .parquet(path))
    rows.where(F.col("day").isNull()).write.mode("overwrite").parquet(rejects_path)
    reader = rows.sparkSession.read.schema(rows.schema)
    return reader.parquet(path).select(*CONFORMED_COLUMNS).union(
        reader.parquet(rejects_path).select(*CONFORMED_COLUMNS))
