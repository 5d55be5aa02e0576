-- Paid-search orders that also carry a voucher label.
WITH {conformed_exports}, {train_tags}, {kept_sales}, {channel_labels},
orders AS (
    SELECT vertical, order_id, bool_or(in_cohort) AS cohort, bool_or(label <> 'organic') AS voucher
    FROM attributed WHERE vertical IN ('hotel', 'flight') AND order_id IS NOT NULL
    GROUP BY ALL
)
SELECT vertical, count(*) FILTER (WHERE cohort) AS cohort_orders,
       count(*) FILTER (WHERE cohort AND voucher) AS overlap_orders,
       (count(*) FILTER (WHERE cohort AND voucher))
           / nullif(count(*) FILTER (WHERE cohort), 0) AS overlap_share
FROM orders GROUP BY vertical
