"""Per-product-line profiles: the data that makes one report pipeline serve all lines.

The six product lines ("verticals") share one pipeline.  What differs between
them - row filters, the sales window, the attribution rules, how voucher cost
and units are counted, which ratios are guarded - is held here as data.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

# Report channel layouts, in the order the written report lists them.
LONG_LAYOUT = (
    "adwords", "loyalty", "crm", "campaign", "affiliate", "cross_sell", "other_voucher",
    "other", "pr", "sms", "social", "display", "seo", "offline", "total",
)
SHORT_LAYOUT = (
    "adwords", "loyalty", "crm", "campaign", "affiliate", "other_voucher", "display",
    "sms", "seo", "pr", "social", "other", "total", "offline",
)

# Channels whose budget comes from the spend ledger.
SPEND_CHANNELS = ("adwords", "affiliate", "display", "sms", "seo", "pr", "social", "offline")
# Channels whose budget comes from voucher discounts (affiliate takes both).
VOUCHER_CHANNELS = ("loyalty", "crm", "campaign", "affiliate", "cross_sell", "other_voucher")
# Non-performance channels: spend only, no attributed orders.
ZERO_ORDER_CHANNELS = ("pr", "sms", "social", "display", "seo")
# Report channel -> attribution label it reads its orders and units from.
CHANNEL_LABEL = {
    "loyalty": "loyalty", "crm": "crm", "campaign": "campaign", "affiliate": "affiliate",
    "cross_sell": "cross_sell", "other_voucher": "other_voucher", "other": "organic",
}
# Marketing class of each channel for the plan sheet.
PERFORMANCE_CHANNELS = (
    "adwords", "loyalty", "crm", "campaign", "affiliate", "cross_sell", "other_voucher",
)
NON_PERFORMANCE_CHANNELS = ("pr", "sms", "social", "seo", "offline", "display")

# Consumer sales channels each line counts (exact text).
HOTEL_SALES_CHANNELS = (
    "web", "android", "ios", "partner-wallet", "telesales", "pwa", "mobile-carrier",
)
FLIGHT_SALES_CHANNELS = ("web", "android", "ios", "partner-wallet", "unknown")

# Rule kinds, checked in order; the first that holds gives the label.
#   ("tag", word, label)        tag contains word, ASCII case ignored
#   ("tag_paid", word, label)   as "tag", and the UTM campaign marks paid search
#   ("no_code", None, label)    the sale carries no voucher code
#   ("zero_discount", None, l)  the discount equals 0 (a missing one does not)
#   ("code_prefix", p, label)   the lower-cased code starts with p
# After the list: a sale with a code is other_voucher, any other is organic.
HOTEL_RULES = (
    ("tag", "affiliate-guarantee", "guarantee_affiliate"),
    ("tag", "affiliate", "affiliate"),
    ("tag_paid", "guarantee", "guarantee_adwords"),
    ("tag", "guarantee", "guarantee_organic"),
    ("tag", "cross", "cross_sell"),
    ("tag", "campaign", "campaign"),
    ("tag", "journey", "crm"),
    ("tag", "loyalty", "loyalty"),
)
FLIGHT_RULES = (
    ("tag", "affiliate", "affiliate"),
    ("tag", "campaign", "campaign"),
    ("tag", "journey", "crm"),
    ("tag", "loyalty", "loyalty"),
)
BUS_RULES = (("no_code", None, "organic"),) + FLIGHT_RULES
TICKET_RULES = (
    ("no_code", None, "organic"),
    ("tag", "loyalty", "loyalty"),
    ("tag", "campaign", "campaign"),
    ("tag", "affiliate", "affiliate"),
    ("tag", "journey", "crm"),
)
INT_HOTEL_RULES = (
    ("zero_discount", None, "organic"),
    ("tag", "affiliate", "affiliate"),
    ("tag", "campaign", "campaign"),
    ("tag", "journey", "crm"),
    ("code_prefix", "slih", "loyalty"),
)


@dataclass(frozen=True)
class VerticalProfile:
    """Everything that sets one product line's report apart from the others.

    name            conformed vertical key (also the panel export's key)
    label           vertical name written in the report
    table           sales export the line reads
    product         exact ledger product text of its spend
    sales_channels  allow-list of consumer sales channels, or None
    keep_status     status a row must have, or None
    drop_status     status that removes a row (a missing status stays), or None
    require_order   drop rows without an order id
    window_mode     'timestamp' (start 00:00 <= time <= end 00:00), 'day', or None
    discount_factor multiplier on discounts in the budget
    voucher_once    count a voucher once per order (ticket-grain exports)
    rules           ordered attribution rules (see above)
    cohort          paid-search cohort: 'hotel', 'paid', or None for the overall basket
    blended_net_offline  total-row cost ratios leave offline spend out
    guard           zero-divisor policy: 'other_voucher_cpo', 'none', 'channels_zero', 'zero_fill'
    cross_sell      'filled', 'null' or None (no row)
    layout          channel rows in report order
    """

    name: str
    label: str
    table: str
    product: str
    sales_channels: tuple[str, ...] | None
    keep_status: str | None
    drop_status: str | None
    require_order: bool
    window_mode: str | None
    discount_factor: int
    voucher_once: bool
    rules: tuple
    cohort: str | None
    blended_net_offline: bool
    guard: str
    cross_sell: str | None
    layout: tuple[str, ...]


PROFILES: dict[str, VerticalProfile] = {
    p.name: p
    for p in (
        VerticalProfile("hotel", "hotel", "hotel_bookings", "Domestic Hotel",
                        HOTEL_SALES_CHANNELS, None, None, False, "timestamp", 10, False,
                        HOTEL_RULES, "hotel", True, "other_voucher_cpo", "filled", LONG_LAYOUT),
        VerticalProfile("flight", "flight", "flight_invoices", "Domestic Flight",
                        FLIGHT_SALES_CHANNELS, "issue-succeeded", None, False, "timestamp", 1,
                        False, FLIGHT_RULES, "paid", True, "other_voucher_cpo", "null",
                        LONG_LAYOUT),
        VerticalProfile("bus", "bus", "bus_bookings", "Bus", None, None, "FAILED", False, None,
                        1, False, BUS_RULES, None, False, "other_voucher_cpo", "null",
                        LONG_LAYOUT),
        VerticalProfile("int_flight", "int_flight", "intflight_tickets", "Int. Flight", None,
                        None, None, True, None, 1, True, TICKET_RULES, None, False, "none",
                        "null", LONG_LAYOUT),
        VerticalProfile("int_hotel", "Inthotel", "inthotel_bookings", "Int. Hotel", None, None,
                        None, False, None, 1, False, INT_HOTEL_RULES, None, False,
                        "channels_zero", "null", LONG_LAYOUT),
        VerticalProfile("train", "train", "train_tickets", "Train", None, None, None, False,
                        "day", 1, True, TICKET_RULES, None, False, "zero_fill", None,
                        SHORT_LAYOUT),
    )
}
VERTICALS = tuple(PROFILES)
REPORT_LABELS = {p.name: p.label for p in PROFILES.values()}

# The brand block: spend only, for non-performance channels.
BRAND_LABEL = "brand"
BRAND_PRODUCT = "Brand"
BRAND_LAYOUT = SHORT_LAYOUT
BRAND_SPEND_CHANNELS = ("display", "sms", "seo", "pr", "social", "offline")
SPEND_FACTOR = 10

# Ledger product text -> vertical, for pacing against the plan.
PRODUCT_VERTICAL = {p.product: p.name for p in PROFILES.values()} | {BRAND_PRODUCT: BRAND_LABEL}

# Report row order of the written file.
REPORT_ORDER = tuple(p.label for p in PROFILES.values()) + (BRAND_LABEL,)

DEFAULT_START = date(2023, 7, 1)
DEFAULT_END = date(2023, 7, 31)


@dataclass(frozen=True)
class Period:
    """One reporting window: inclusive ``start`` and ``end`` days, keyed by ``key``."""

    key: date
    start: date
    end: date


def single_period(start: date = DEFAULT_START, end: date = DEFAULT_END) -> list[Period]:
    return [Period(start, start, end)]


def month_periods(first_month: date, last_month: date) -> list[Period]:
    """Calendar months from ``first_month`` to ``last_month`` inclusive."""
    periods = []
    current = first_month.replace(day=1)
    while current <= last_month:
        following = (current.replace(day=28) + timedelta(days=4)).replace(day=1)
        periods.append(Period(current, current, following - timedelta(days=1)))
        current = following
    return periods


def as_date(value) -> date:
    return value if isinstance(value, date) else date.fromisoformat(str(value))
