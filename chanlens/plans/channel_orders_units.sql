-- Distinct orders, rows and units per line and label, plus totals.
WITH {conformed_exports}, {train_tags}, {kept_sales}, {channel_labels}
SELECT vertical, label, count(DISTINCT order_id) AS orders, count(*) AS rows, sum(units) AS units
FROM attributed GROUP BY vertical, label
UNION ALL
SELECT vertical, 'total', count(DISTINCT order_id), count(*), sum(units)
FROM attributed GROUP BY vertical
