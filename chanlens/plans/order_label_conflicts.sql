-- Orders whose rows carry two or more labels.
WITH {conformed_exports}, {train_tags}, {kept_sales}, {channel_labels}
SELECT vertical, order_id, list_sort(list_distinct(list(label))) AS labels, count(*) AS rows
FROM attributed WHERE order_id IS NOT NULL
GROUP BY vertical, order_id HAVING count(DISTINCT label) >= 2
