-- The flight paid-search cohort in July 2023.
WITH {conformed_exports}, {train_tags}, {kept_sales}, {channel_labels}
SELECT count(*) AS rows, count(DISTINCT order_id) AS orders, coalesce(sum(units), 0.0) AS units,
       coalesce(sum(units), 0.0) / nullif(count(DISTINCT order_id), 0) AS basket
FROM attributed WHERE vertical = 'flight' AND in_cohort
