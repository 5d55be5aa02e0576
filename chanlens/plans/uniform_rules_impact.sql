-- Kept July 2023 rows by their label and the one that the domestic flight rules would give.
WITH {conformed_exports}, {train_tags}, {kept_sales}, {channel_labels}
SELECT vertical, label,
       CASE WHEN contains(t, 'affiliate') THEN 'affiliate' WHEN contains(t, 'campaign') THEN 'campaign'
            WHEN contains(t, 'journey') THEN 'crm' WHEN contains(t, 'loyalty') THEN 'loyalty'
            WHEN code IS NOT NULL THEN 'other_voucher' ELSE 'organic' END AS new_label,
       count(*) AS rows, count(DISTINCT order_id) AS orders, sum(units) AS units,
       coalesce(sum(CAST(discount AS DECIMAL(20, 2))), 0) AS discount
FROM attributed GROUP BY ALL
