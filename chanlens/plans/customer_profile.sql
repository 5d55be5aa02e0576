-- One profile per phone number over all product lines that have one.
WITH {conformed_exports}, {train_tags}, {all_kept_sales}, {channel_labels},
sales AS (
    SELECT *, right(phone, 10) AS customer FROM attributed
    WHERE sold_at IS NOT NULL AND regexp_replace(phone, '\s', '', 'g') <> ''
), firsts AS (
    SELECT customer, vertical, label FROM sales
    QUALIFY row_number() OVER (PARTITION BY customer ORDER BY sold_at, vertical, label) = 1
), totals AS (
    SELECT customer, CAST(min(sold_at) AS DATE) AS first_day, CAST(max(sold_at) AS DATE) AS last_day,
           count(DISTINCT (vertical, order_id)) FILTER (WHERE order_id IS NOT NULL) AS orders,
           count(DISTINCT (vertical, order_id)) FILTER (WHERE order_id IS NOT NULL AND code IS NOT NULL) AS voucher_orders,
           list_sort(list(DISTINCT vertical)) AS verticals
    FROM sales GROUP BY customer
)
SELECT customer, first_day, vertical AS first_vertical, label AS first_label, last_day, orders,
       voucher_orders, verticals
FROM totals JOIN firsts USING (customer)
