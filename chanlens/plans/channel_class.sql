-- The July 2023 report with each channel's marketing class.
WITH {conformed_exports}, {train_tags}, {kept_sales}, {channel_labels}, {typed_ledger}, {spend_and_panel}, {report_cells}
SELECT vertical, channel, budget, orders, units, cpo, cpt, order_share,
       CASE WHEN channel IN ('adwords', 'loyalty', 'crm', 'campaign', 'affiliate', 'cross_sell',
                             'other_voucher') THEN 'performance'
            WHEN channel IN ('pr', 'sms', 'social', 'seo', 'offline', 'display')
                THEN 'non_performance' END AS class
FROM final
