"""Row filters, sales windows and channel attribution.

Each product line keeps its rows by its own filters and window, then labels
every kept row with one marketing channel by an ordered rule list (first match
wins).  Labels are per row, so one order can land in several channels.  All of
it is column expressions: no shuffle, no Python on the workers.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlens.functions.text import ascii_lower, code_prefix, code_starts, is_paid_search
from chanlens.profiles import PROFILES, VERTICALS, Period, VerticalProfile
from chanlens.sources.exports import read_export
from chanlens.sources.lookups import read_voucher_codes

ATTRIBUTED_COLUMNS = ("vertical", "order_id", "sold_at", "day", "tag", "code", "discount",
                      "units", "label")


def _has(tag_lc: Column, word: str) -> Column:
    return F.coalesce(tag_lc.contains(word.lower()), F.lit(False))


def rule_condition(kind: str, arg: str | None, tag_lc: Column | None = None) -> Column:
    """The test behind one attribution rule kind (see ``chanlens.profiles``).

    ``tag_lc`` is the tag already lower-cased (A-Z only); it defaults to
    lower-casing ``tag`` here.
    """
    tag_lc = ascii_lower("tag") if tag_lc is None else tag_lc
    if kind == "tag":
        return _has(tag_lc, arg)
    if kind == "tag_paid":
        return _has(tag_lc, arg) & is_paid_search("utm")
    if kind == "no_code":
        return F.col("code").isNull()
    if kind == "zero_discount":
        return F.coalesce(F.col("discount") == 0, F.lit(False))
    if kind == "code_prefix":
        return code_starts("code", arg)
    raise ValueError(f"unknown rule kind {kind!r}")


def label_expr(rules: Sequence[tuple], tag_lc: Column | None = None) -> Column:
    """Ordered rules as one CASE: first match wins; then other_voucher if a code, else organic."""
    tag_lc = ascii_lower("tag") if tag_lc is None else tag_lc
    expr = None
    for kind, arg, label in rules:
        cond = rule_condition(kind, arg, tag_lc)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    fallback = F.when(F.col("code").isNotNull(), "other_voucher").otherwise("organic")
    return fallback if expr is None else expr.otherwise(fallback)


def cohort_expr(profile: VerticalProfile, tag_lc: Column | None = None) -> Column:
    """Paid-search cohort membership of a row, independent of its label."""
    paid = is_paid_search("utm")
    if profile.cohort == "hotel":
        tag_lc = ascii_lower("tag") if tag_lc is None else tag_lc
        guarantee_only = _has(tag_lc, "guarantee") & ~_has(tag_lc, "affiliate-guarantee")
        return paid & (F.col("code").isNull() | guarantee_only)
    if profile.cohort == "paid":
        return paid
    return F.lit(False)


def row_filter(profile: VerticalProfile, apply_allow_list: bool = True) -> Column:
    """The line's row filters (status, sales channel, order id), window excluded."""
    cond = F.lit(True)
    if profile.keep_status is not None:
        cond = cond & F.coalesce(F.col("status") == profile.keep_status, F.lit(False))
    if profile.drop_status is not None:
        cond = cond & ~F.col("status").eqNullSafe(profile.drop_status)
    if profile.require_order:
        cond = cond & F.col("order_id").isNotNull()
    if apply_allow_list and profile.sales_channels is not None:
        cond = cond & F.coalesce(F.col("sales_channel").isin(list(profile.sales_channels)),
                                 F.lit(False))
    return cond


def _window_test(profile: VerticalProfile, start, end) -> Column:
    if profile.window_mode == "timestamp":
        # Compared on the timestamp: start 00:00 <= time <= end 00:00.
        lo = F.lit(f"{start} 00:00:00").cast("timestamp_ntz")
        hi = F.lit(f"{end} 00:00:00").cast("timestamp_ntz")
        return (F.col("sold_at") >= lo) & (F.col("sold_at") <= hi)
    return (F.col("day") >= F.lit(start)) & (F.col("day") <= F.lit(end))


def with_period(df: DataFrame, profile: VerticalProfile,
                periods: Sequence[Period] | None) -> DataFrame:
    """Tag each row with the reporting period it falls in; drop rows in none.

    Lines without a sales window take every row with a null period (their
    measures apply to every period).  The overall span is also applied as a
    plain range filter, so Spark pushes it into the Parquet scan.
    """
    if not periods or profile.window_mode is None:
        return df.withColumn("period", F.lit(None).cast("date"))
    span = _window_test(profile, min(p.start for p in periods), max(p.end for p in periods))
    period = None
    for p in periods:
        test = _window_test(profile, p.start, p.end)
        period = (F.when(test, F.lit(p.key)) if period is None
                  else period.when(test, F.lit(p.key)))
    return df.where(span).withColumn("period", period).where(F.col("period").isNotNull())


def voucher_prefix_lookup(voucher_codes: DataFrame, n: int = 5) -> DataFrame:
    """One category per lower-cased ``n``-character code prefix; the last sheet row wins."""
    return (voucher_codes
            .select(code_prefix(F.lower("code"), n).alias("prefix"), "seq", "category")
            .groupBy("prefix")
            .agg(F.max_by("category", "seq").alias("category")))


def tag_by_prefix(sales: DataFrame, lookup: DataFrame, n: int = 5) -> DataFrame:
    """Set ``tag`` from the dictionary category of the code's prefix (left lookup).

    A missing or unmatched code gets a null tag; the join never adds rows
    because the lookup holds one row per prefix.
    """
    small = lookup.select(F.col("prefix").alias("_prefix"), F.col("category").alias("_category"))
    joined = sales.join(small, code_prefix(sales["code"], n) == small["_prefix"], "left")
    return joined.withColumn("tag", F.col("_category")).drop("_prefix", "_category")


def attribute(df: DataFrame, profile: VerticalProfile) -> DataFrame:
    """Add ``label`` and the paid-search ``in_cohort`` flag to conformed rows of one line.

    The tag is lower-cased once per row in its own projection, and every rule
    tests that column, so the rule chain does not repeat the conversion.
    """
    tag_lc = F.col("_tag_lc")
    return (df.withColumn("_tag_lc", ascii_lower("tag"))
            .withColumns({"label": label_expr(profile.rules, tag_lc),
                          "in_cohort": cohort_expr(profile, tag_lc)})
            .drop("_tag_lc"))


def attribute_lines(
    conformed: dict[str, DataFrame],
    periods: Sequence[Period] | None,
    voucher_lookup: DataFrame | None = None,
    apply_allow_list: bool = True,
    extra_filters: dict[str, Column] | None = None,
) -> DataFrame:
    """Keep and label the conformed rows of each line (batch or streaming frames alike).

    ``conformed`` maps a line name to its conformed rows; ``voucher_lookup`` (one
    category per code prefix) tags train rows.  Returns the union with ``period``.
    """
    frames = []
    for name, df in conformed.items():
        profile = PROFILES[name]
        df = df.where(row_filter(profile, apply_allow_list))
        if extra_filters and name in extra_filters:
            df = df.where(extra_filters[name])
        df = with_period(df, profile, periods)
        if name == "train":
            df = tag_by_prefix(df, voucher_lookup)
        frames.append(attribute(df, profile))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def attributed_sales(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[Period] | None,
    verticals: Iterable[str] = VERTICALS,
    apply_allow_list: bool = True,
    extra_filters: dict[str, Column] | None = None,
) -> DataFrame:
    """Kept and labelled sale rows of the requested lines, with a ``period`` column.

    ``periods=None`` opens the window to the whole span.
    """
    verticals = list(verticals)
    conformed = {name: read_export(spark, data_dir, name) for name in verticals}
    lookup = None
    if "train" in conformed:
        lookup = voucher_prefix_lookup(read_voucher_codes(spark, data_dir))
    return attribute_lines(conformed, periods, lookup, apply_allow_list, extra_filters)
