"""Streaming jobs: files arriving in drops, late rows, restarts, exactly-once results."""

from __future__ import annotations

import os
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from chanlens.plans.merge import incremental_sales_merge
from chanlens.sources.exports import EXPORT_COLUMNS, EXPORT_SCHEMAS

ARROW = {"string": pa.string(), "double": pa.float64(), "bigint": pa.int64(),
         "boolean": pa.bool_(), "timestamp_ntz": pa.timestamp("us")}
TABLES = {"hotel": "hotel_bookings", "flight": "flight_invoices", "bus": "bus_bookings",
          "int_flight": "intflight_tickets", "int_hotel": "inthotel_bookings",
          "train": "train_tickets"}

# (order_id, time, tag, code, discount, units) per line; every line gets the same kinds of rows.
FIRST = [("A1", datetime(2023, 7, 2, 10), "Loyalty-Club", "L1", 100.0, 2.0),
         ("A1", datetime(2023, 7, 2, 10), "Loyalty-Club", "L1", 100.0, 1.0),
         ("A2", datetime(2023, 7, 3, 9), None, None, None, 1.0),
         ("A3", datetime(2023, 7, 3, 11), "journey-x", "J9", 50.0, 3.0)]
# The second drop repeats order A1 (another ticket, same amount) and carries a late row.
SECOND = [("A1", datetime(2023, 7, 2, 10), "Loyalty-Club", "L1", 100.0, 1.0),
          ("A9", datetime(2023, 6, 1, 8), "campaign", "C1", 20.0, 2.0),
          ("A2", datetime(2023, 7, 3, 9), None, None, None, 1.0)]


def _export_columns(vertical, rows):
    """Rows in the export's own layout (made up for the test)."""
    schema = EXPORT_SCHEMAS[vertical]
    src = {v: k for k, v in EXPORT_COLUMNS[vertical].items() if v}
    cols = {}
    for name, dtype in schema.items():
        field = src.get(name)
        values = []
        for order, time, tag, code, discount, units in rows:
            value = {"order_id": order, "tag": tag, "code": code, "discount": discount,
                     "units": units, "utm": "123", "sales_channel": "web",
                     "status": "issue-succeeded" if vertical == "flight" else "SUCCESS",
                     "phone": "09120000000", "new_user": True, "fulfilled": True}.get(field)
            if field == "sold_at":
                value = time.strftime("%Y-%m-%d %H:%M:%S") if vertical == "train" else time
            if name == "ticket_count" or name == "number_of_seats_per_book":
                value = int(units)
            if name == "empty_seat_fraction_per_route":
                value = units - 1.0
            values.append(value)
        cols[name] = pa.array(values, type=ARROW[dtype.simpleString()])
    return pa.table(cols)


def write_drop(folder, rows, part: str):
    for vertical, table in TABLES.items():
        os.makedirs(os.path.join(folder, f"{table}.parquet"), exist_ok=True)
        pq.write_table(_export_columns(vertical, rows),
                       os.path.join(folder, f"{table}.parquet", f"part-{part}.parquet"))


def write_lookups(folder):
    pq.write_table(pa.table({"seq": pa.array([1, 2], pa.int64()),
                             "discountcode": ["L1XYZ", "J9"],
                             "discountcategory": ["Loyalty", "Journey"]}),
                   os.path.join(folder, "voucher_codes.parquet"))
    pq.write_table(pa.table({"action_in_channels": ["search", "search", "tv"],
                             "channel_type": ["adwords", "adwords", "offline"]}),
                   os.path.join(folder, "channel_map.parquet"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def folders(tmp_path):
    data = str(tmp_path / "data")
    os.makedirs(data)
    write_lookups(data)
    return data, str(tmp_path / "state")


def test_drop_merge_replaces_orders_and_survives_reruns(spark, tmp_path):
    early, late = str(tmp_path / "early"), str(tmp_path / "late")
    write_drop(early, FIRST, "0001")
    changed = [("A1", datetime(2023, 7, 2, 10), "Loyalty-Club", "L1", 90.0, 5.0),
               ("A2", datetime(2023, 7, 3, 9), None, None, None, 1.0)]
    write_drop(late, changed, "0001")
    target = str(tmp_path / "merged")
    merged = incremental_sales_merge(spark, [early, late], target)
    got = {(r["vertical"], r["order_id"]): (r["discount"], r["units"]) for r in merged.collect()}
    assert got[("hotel", "A1")] == (90.0, 5.0)                      # latest rows only
    assert merged.where("vertical = 'hotel' and order_id = 'A1'").count() == 1
    assert ("hotel", "A3") in got                                   # untouched orders stay
    again = incremental_sales_merge(spark, [early, late], target)   # a rerun changes nothing
    assert _rows(again) == _rows(merged)
