-- Voucher cost per line and label, per row or once per order.
WITH {conformed_exports}, {train_tags}, {kept_sales}, {channel_labels},
per_order AS (
    SELECT vertical, 'all' AS k, label, order_id,
           sum(DISTINCT CAST(discount AS DECIMAL(20, 2))) AS once,
           sum(CAST(discount AS DECIMAL(20, 2))) AS per_row, sum(units) AS units
    FROM attributed GROUP BY ALL
)
SELECT vertical, label, CAST(CASE WHEN vertical IN ('int_flight', 'train') THEN coalesce(sum(once), 0)
                 WHEN vertical = 'hotel' THEN 10 * coalesce(sum(per_row), 0)
                 ELSE coalesce(sum(per_row), 0) END AS DOUBLE) AS voucher_cost, count(order_id) AS orders
FROM per_order GROUP BY vertical, label
