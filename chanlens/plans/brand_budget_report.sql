-- The July 2023 brand block.
WITH {conformed_exports}, {train_tags}, {kept_sales}, {channel_labels}, {typed_ledger}, {spend_and_panel}, {report_cells}
SELECT vertical, channel, budget, orders, units, cpo, cpt, order_share FROM final WHERE vertical = 'brand'
