"""Merging export drops: moved orders, equal folder names, reruns and stopped runs."""

from datetime import datetime

import pyarrow as pa
import pytest

from chanlens.plans import merge
from chanlens.sources.exports import EXPORT_SCHEMAS, read_exports
from chanlens.profiles import PROFILES
from tests.conftest import write_table

ARROW = {"string": pa.string(), "double": pa.float64(), "bigint": pa.int64(), "boolean": pa.bool_(),
         "timestamp_ntz": pa.timestamp("us")}


def write_drop(folder, hotel, train=()):
    """Empty exports, but for hotel (id, day of July, nights) and train (id, paid_at) rows."""
    folder.mkdir(parents=True)
    for vertical, schema in EXPORT_SCHEMAS.items():
        columns = {name: (ARROW[kind.simpleString()], []) for name, kind in schema.items()}
        filled = {}
        if vertical == "hotel":
            filled = {"booking_id": [r[0] for r in hotel],
                      "registered_date": [datetime(2023, 7, r[1]) for r in hotel],
                      "room_nights": [float(r[2]) for r in hotel]}
        elif vertical == "train":
            filled = {"order_id": [r[0] for r in train], "paid_at": [r[1] for r in train]}
        rows = max((len(v) for v in filled.values()), default=0)
        write_table(folder, PROFILES[vertical].table,
                    {name: (kind, filled.get(name, [None] * rows)) for name, (kind, _) in columns.items()})
    return str(folder)


def content(df):
    return sorted((r["order_id"], r["day"].day, r["units"]) for r in df.collect())


@pytest.fixture
def drops(tmp_path):
    first = write_drop(tmp_path / "a" / "x", [("A", 1, 1), ("B", 1, 2)], [("T", "?")])
    second = write_drop(tmp_path / "b" / "x", [("A", 2, 3), ("C", 2, 4)])
    return first, second, str(tmp_path / "merged")


def test_a_moved_order_exists_once_and_equal_folder_names_both_merge(spark, drops):
    first, second, target = drops
    merge.incremental_sales_merge(spark, [first], target)
    merged = merge.incremental_sales_merge(spark, [second], target)
    assert content(merged) == [("A", 2, 3.0), ("B", 1, 2.0), ("C", 2, 4.0)]


def test_an_old_drop_passed_again_changes_nothing(spark, drops):
    first, second, target = drops
    merge.incremental_sales_merge(spark, [first, second], target)
    assert content(merge.incremental_sales_merge(spark, [first], target)) == [
        ("A", 2, 3.0), ("B", 1, 2.0), ("C", 2, 4.0)]


def test_a_run_stopped_before_its_log_entry_recovers_every_row(spark, drops, monkeypatch):
    first, second, target = drops
    merge.incremental_sales_merge(spark, [first], target)

    def stop(rows):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(merge, "sales_rejects", stop)
        merge.merge_drop(spark, read_exports(spark, second), second, target)
    assert content(merge.merged_sales(spark, target)) == [("A", 1, 1.0), ("B", 1, 2.0)]
    assert len(content(merge.incremental_sales_merge(spark, [first, second], target))) == 3


def test_rows_without_a_day_reach_the_rejects(spark, drops):
    first, _, target = drops
    merge.incremental_sales_merge(spark, [first], target)
    rejects = spark.read.parquet(f"{target}/rejects/drop=1").collect()
    assert [(r["order_id"], r["reason"]) for r in rejects] == [("T", "time")]
