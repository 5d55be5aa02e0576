-- Rows per line, tag as is, code presence and label.
WITH {conformed_exports}, {train_tags}, {kept_sales}, {channel_labels}
SELECT vertical, tag, code IS NOT NULL AS has_code, label, count(*) AS rows
FROM attributed GROUP BY ALL
