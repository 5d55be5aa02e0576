-- The July 2023 report plus one deduplication row per line.
WITH {conformed_exports}, {train_tags}, {kept_sales}, {channel_labels}, {typed_ledger}, {spend_and_panel}, {report_cells}
SELECT vertical, channel, budget, orders, units, cpo, cpt, order_share FROM final
UNION ALL
SELECT vertical, 'deduplicate', 0.0,
       CAST(max(orders) FILTER (WHERE channel = 'total')
            - coalesce(sum(orders) FILTER (WHERE channel <> 'total'), 0) AS BIGINT),
       CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
FROM final WHERE vertical <> 'brand' GROUP BY vertical
