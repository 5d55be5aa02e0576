"""Exports, ledger and series delivered as CSV, with everything such files hold (made up here)."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from chanlens.plans import forecast, sales, spend
from chanlens.profiles import PROFILES
from chanlens.sources.exports import EXPORT_SCHEMAS
from chanlens.sources.tables import MISSING_WORDS, SchemaMismatch


def write_exports(folder, **rows: str) -> str:
    """One CSV per product line: the given text, or a header alone."""
    for line, profile in PROFILES.items():
        text = rows.get(line, ",".join(EXPORT_SCHEMAS[line]) + "\n")
        (folder / f"{profile.table}.csv").write_text(text, newline="")
    return str(folder)


# Columns in another order, one more than needed, and white space around names.
HOTEL = (' channel ,booking_id,registered_date,tag,discount_code ,discount_code_value,utm_campaign,extra,'
         'room_nights,mobile\n'
         'web,0007,2023-07-02 10:11:12.131415,"Loyalty, ""gold""\nclub\r\nmember", Ab-1 ,1250.5,۱۲۳,x,2.0,0912\n'
         '"web",8,2023-07-03T00:00:00,"","NA",nan,"#N/A",,1,"\t"\n'
         'WEB,8,2023-07-03T00:00:00,nAn,null ,,,,1,\n')


def test_csv_fields_keep_their_text_and_lose_missing_words(spark, tmp_path):
    folder = write_exports(
        tmp_path, hotel=HOTEL,
        flight=",".join(EXPORT_SCHEMAS["flight"]) + "\nF1,2023-07-01,crm,X,5,3.0,,web,issue-succeeded,,True\n",
        train=",".join(EXPORT_SCHEMAS["train"]) + "\n01,,A,1,,\n02,2023-06-19T08:00:00.5+03:30,A,,0.25,\n")
    got = sorted(map(tuple, sales.csv_exports_load(spark, folder, str(tmp_path / "out")).collect()),
                 key=lambda r: (r[0], r[1], str(r[4])))
    day = datetime(2023, 7, 3)
    assert got == [
        ("flight", "F1", datetime(2023, 7, 1), date(2023, 7, 1), "crm", "x", 5.0, 3.0, None, "web",
         "issue-succeeded"),
        ("hotel", "0007", datetime(2023, 7, 2, 10, 11, 12, 131415), date(2023, 7, 2),
         'Loyalty, "gold"\nclub\r\nmember', " ab-1 ", 1250.5, 2.0, "۱۲۳", "web", None),
        ("hotel", "8", day, day.date(), None, None, None, 1.0, None, "web", None),
        ("hotel", "8", day, day.date(), "nAn", "null ", None, 1.0, None, "WEB", None),
        ("train", "01", None, None, None, "a", 1.0, 1.0, None, None, None),
        ("train", "02", datetime(2023, 6, 19, 8, 0, 0, 500000), date(2023, 6, 19), None, "a", None,
         1.25, None, None, None),
    ]


def test_every_missing_word_is_null_quoted_or_not(spark, tmp_path):
    header = ",".join(EXPORT_SCHEMAS["int_hotel"])
    rows = "".join(f"{i},2023-07-01,{word},\"{word}\",{word},1,{word},,\n" for i, word in enumerate(MISSING_WORDS))
    folder = write_exports(tmp_path, int_hotel=f"{header}\n{rows}")
    got = sales.csv_exports_load(spark, folder, str(tmp_path / "out")).collect()
    assert len(got) == len(MISSING_WORDS)
    assert all(r["tag"] is r["code"] is r["discount"] is r["sales_channel"] is None for r in got)


def test_a_missing_column_stops_the_load_before_it_writes(spark, tmp_path):
    folder = write_exports(tmp_path, bus="book_id,pay_at\n1,2023-07-01\n")
    with pytest.raises(SchemaMismatch, match="bus_bookings: missing column discount_code_tag"):
        sales.csv_exports_load(spark, folder, str(tmp_path / "out"))
    assert not list(tmp_path.glob("out*"))


def test_header_only_files_load_as_an_empty_table(spark, tmp_path):
    folder = write_exports(tmp_path)
    for line_breaks in (True, False):
        got = sales.csv_exports_load(spark, folder, str(tmp_path / f"out-{line_breaks}"), line_breaks)
        assert got.count() == 0 and got.columns[:3] == ["vertical", "order_id", "sold_at"]


def test_ledger_and_series_read_from_csv(spark, tmp_path):
    (tmp_path / "spend_ledger.csv").write_text(
        "entry_date,action_in_channels,product,cost_tt,vendor\n"
        '2023-07-01,"ads, web",Bus,"1,200.50",x\n2023-07-01,tv,Bus,n/a,x\n,,,,\n2023/07/02,tv,Bus,5,"a\nb"\n')
    (tmp_path / "daily_units.csv").write_text(
        "series,day,units\nbus/a,2023-07-01,2\nbus/a,2023-07-01,3.5\nbus/a,2023-07-02,\n")
    ledger = spend.spend_ledger_load(spark, str(tmp_path), str(tmp_path / "rejects")).collect()
    assert [(r["day"], r["action"], r["product"], float(r["cost"])) for r in ledger] == [
        (date(2023, 7, 1), "ads, web", "Bus", 1200.5)]
    rejects = {(r["entry_date"], r["reason"]) for r in spend.spend_ledger_rejects(spark, str(tmp_path)).collect()}
    assert rejects == {("2023-07-01", "cost"), ("2023/07/02", "date")}
    loaded = forecast.daily_series_load(spark, str(tmp_path), str(tmp_path / "series")).collect()
    assert sorted((r["series"], r["day"], r["units"]) for r in loaded) == [
        ("bus/a", date(2023, 7, 1), 5.5), ("bus/a", date(2023, 7, 2), None)]
