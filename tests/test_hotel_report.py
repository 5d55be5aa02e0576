"""The hotel channel report on a hand-worked case.

Window 2023-07-01..2023-07-21, four ad-panel orders.  One booking falls after
midnight of the end day, one is off the sales-channel allow-list; the ledger
holds a blank cost, an unmapped action and a row dated before the window.
"""

from datetime import date, datetime

import pyarrow as pa
import pytest

from chanlens.plans import actuals, sales, spend
from tests.conftest import write_table

S, D, TS = pa.string(), pa.float64(), pa.timestamp("us")

BOOKINGS = [
    # id, time, channel, tag, code, utm, nights, discount
    ("H1", datetime(2023, 7, 1), "web", "Loyalty-Club", "L1", None, 2.0, 100.0),
    ("H1", datetime(2023, 7, 1), "web", "Loyalty-Club", "L1", None, 1.0, 50.0),
    ("H2", datetime(2023, 7, 2), "web", "journey-welcome", "J1", None, 3.0, 200.0),
    ("H3", datetime(2023, 7, 3), "web", "Journey-Cross", "X1", None, 1.0, 30.0),
    ("H4", datetime(2023, 7, 4), "web", "loyalty-campaign", "C1", "111", 2.0, 80.0),
    ("H5", datetime(2023, 7, 5), "web", "Affiliate-site", "A1", None, 4.0, 120.0),
    ("H6", datetime(2023, 7, 6), "web", "guarantee", "G1", "222", 5.0, 500.0),
    ("H7", datetime(2023, 7, 7), "web", None, None, "333", 2.0, None),
    ("H8", datetime(2023, 7, 8), "web", None, "Z1", None, 1.0, 10.0),
    ("H9", datetime(2023, 7, 21), "web", None, None, "brand_x", 3.0, None),
    ("H10", datetime(2023, 7, 21, 10), "web", None, None, None, 9.0, None),
    ("H11", datetime(2023, 7, 9), "b2b", None, None, None, 9.0, None),
]

LEDGER = [
    ("2023-07-02", "search", "Domestic Hotel", "1,000"),
    ("2023-07-03", "aff", "Domestic Hotel", "40"),
    ("2023-07-04", "text", "Domestic Hotel", "20"),
    ("2023-07-05", "tv", "Domestic Hotel", "300"),
    ("2023-07-06", "search", "Domestic Hotel", ""),
    ("2023-07-07", "unmapped", "Domestic Hotel", "5,000"),
    ("2023-06-30", "search", "Domestic Hotel", "7,000"),
]

MAP = [("search", "adwords"), ("aff", "affiliate"), ("text", "sms"), ("tv", "offline")]

EXPECTED = {
    # channel: budget, orders, units, cpo, cpt, order_share
    "adwords": (10000, 4, 14, 2500, 714.2857, 0.4444),
    "loyalty": (1500, 1, 3, 1500, 500, 0.1111),
    "crm": (2000, 1, 3, 2000, 666.6667, 0.1111),
    "campaign": (800, 1, 2, 800, 400, 0.1111),
    "affiliate": (1600, 1, 4, 1600, 400, 0.1111),
    "cross_sell": (300, 1, 1, 300, 300, 0.1111),
    "other_voucher": (100, 1, 1, 100, 100, 0.1111),
    "other": (0, 2, 5, 0, 0, 0.2222),
    "pr": (0, 0, 0, 0, 0, 0),
    "sms": (200, 0, 0, 0, 0, 0),
    "social": (0, 0, 0, 0, 0, 0),
    "display": (0, 0, 0, 0, 0, 0),
    "seo": (0, 0, 0, 0, 0, 0),
    "offline": (3000, None, None, None, None, None),
    "total": (19500, 9, 24, 1833.3333, 687.5, 1),
}


@pytest.fixture(scope="module")
def hotel_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("hotel")
    cols = list(zip(*BOOKINGS))
    write_table(folder, "hotel_bookings", {
        "booking_id": (S, list(cols[0])), "registered_date": (TS, list(cols[1])),
        "tag": (S, list(cols[3])), "discount_code": (S, list(cols[4])),
        "discount_code_value": (D, list(cols[7])), "utm_campaign": (S, list(cols[5])),
        "channel": (S, list(cols[2])), "room_nights": (D, list(cols[6])),
        "mobile": (S, [None] * len(BOOKINGS)), "hotel_id": (S, ["1"] * len(BOOKINGS)),
    })
    lcols = list(zip(*LEDGER))
    n = len(LEDGER)
    write_table(folder, "spend_ledger", {
        "entry_date": (S, list(lcols[0])), "action_in_channels": (S, list(lcols[1])),
        "product": (S, list(lcols[2])), "cost_tt": (S, list(lcols[3])),
        "vendor": (S, [""] * n), "invoice_ref": (S, [""] * n), "note": (S, [""] * n),
        "entered_by": (S, [""] * n)})
    write_table(folder, "channel_map", {"action_in_channels": (S, [a for a, _ in MAP]),
                                        "channel_type": (S, [c for _, c in MAP])})
    write_table(folder, "panel_orders", {
        "vertical": (S, ["hotel", "hotel", "hotel", "flight"]),
        "day": (pa.date32(), [date(2023, 7, 2), date(2023, 7, 9), date(2023, 7, 22),
                              date(2023, 7, 2)]),
        "conversions": (pa.int64(), [1, 3, 50, 7])})
    return str(folder)


def _close(actual, expected):
    if expected is None:
        return actual is None
    return actual is not None and abs(actual - expected) <= 1e-4 * max(1.0, abs(expected))


def test_hotel_report_matches_hand_worked_case(spark, hotel_folder):
    rows = actuals.hotel_channel_report(spark, hotel_folder, "2023-07-01", "2023-07-21").collect()
    assert [r["channel"] for r in rows] == list(EXPECTED)
    for r in rows:
        want = EXPECTED[r["channel"]]
        got = (r["budget"], r["orders"], r["units"], r["cpo"], r["cpt"], r["order_share"])
        for g, w, name in zip(got, want, ("budget", "orders", "units", "cpo", "cpt", "share")):
            assert _close(g, w), (r["channel"], name, g, w)


def test_dedup_line_nets_overlap_and_hidden_labels(spark, hotel_folder):
    report = actuals.hotel_channel_report(spark, hotel_folder, "2023-07-01", "2023-07-21")
    dedup = actuals.with_dedup_line(report).where("channel = 'deduplicate'").collect()
    assert len(dedup) == 1
    assert dedup[0]["orders"] == 9 - 12 and dedup[0]["budget"] == 0.0


def test_cohort_is_the_paid_guarantee_and_codeless_rows(spark, hotel_folder):
    row = sales.hotel_paid_search_cohort(spark, hotel_folder, "2023-07-01", "2023-07-21").first()
    assert (row["rows"], row["orders"], row["units"], row["basket"]) == (2, 2, 7.0, 3.5)


def test_spend_window_blank_and_unmapped_rows(spark, hotel_folder):
    rows = {(r["product"], r["channel"]): (r["rows"], float(r["cost"]))
            for r in spend.spend_by_channel(spark, hotel_folder, "2023-07-01",
                                            "2023-07-21").collect()}
    assert rows == {("Domestic Hotel", "adwords"): (1, 10000.0),
                    ("Domestic Hotel", "affiliate"): (1, 400.0),
                    ("Domestic Hotel", "sms"): (1, 200.0),
                    ("Domestic Hotel", "offline"): (1, 3000.0)}
    lost = spend.unmapped_spend(spark, hotel_folder, "2023-07-01", "2023-07-21").collect()
    assert [(r["action"], r["rows"], float(r["cost"])) for r in lost] == [("unmapped", 1, 50000.0)]


def test_report_csv_round_trip(spark, hotel_folder, tmp_path):
    out = str(tmp_path / "report")
    report = actuals.hotel_channel_report(spark, hotel_folder, "2023-07-01", "2023-07-21")
    from chanlens.sources.sinks import write_single_csv
    write_single_csv(report, out)
    write_single_csv(report, out)  # a rerun replaces the output
    back = spark.read.option("header", True).schema(report.schema).csv(out)
    assert back.count() == 15
    offline = back.where("channel = 'offline'").first()
    assert offline["orders"] is None and offline["budget"] == 3000.0
    assert [r["channel"] for r in back.collect()] == list(EXPECTED)
