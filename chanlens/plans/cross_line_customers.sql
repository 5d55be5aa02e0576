-- Customers who start in one product line before they start in another.
WITH {conformed_exports}, {train_tags}, {all_kept_sales}, {channel_labels},
starts AS (
    SELECT right(phone, 10) AS customer, vertical, min(sold_at) AS started FROM attributed
    WHERE sold_at IS NOT NULL AND regexp_replace(phone, '\s', '', 'g') <> ''
    GROUP BY ALL
), moves AS (
    SELECT a.vertical AS from_vertical, b.vertical AS to_vertical, count(*) AS customers,
           avg(CAST(b.started AS DATE) - CAST(a.started AS DATE)) AS avg_days
    FROM starts a JOIN starts b ON a.customer = b.customer AND a.started < b.started
    GROUP BY ALL
)
SELECT from_vertical, to_vertical, customers, from_customers, customers / from_customers AS share, avg_days
FROM moves JOIN (SELECT vertical AS from_vertical, count(*) AS from_customers FROM starts GROUP BY ALL)
USING (from_vertical)
