-- The July 2023 international hotel report, fulfilled only.
WITH {conformed_exports}, {train_tags},
kept AS (
    SELECT *,
           translate(coalesce(tag, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS t,
           coalesce(regexp_full_match(utm, '\p{Nd}+'), FALSE) AS paid
    FROM tagged
    WHERE (vertical = 'hotel' AND sales_channel IN ('web', 'android', 'ios', 'partner-wallet', 'telesales', 'pwa', 'mobile-carrier') AND sold_at BETWEEN TIMESTAMP '2023-07-01 00:00:00' AND TIMESTAMP '2023-07-31 00:00:00')
       OR (vertical = 'flight' AND status = 'issue-succeeded' AND sales_channel IN ('web', 'android', 'ios', 'partner-wallet', 'unknown') AND sold_at BETWEEN TIMESTAMP '2023-07-01 00:00:00' AND TIMESTAMP '2023-07-31 00:00:00')
       OR (vertical = 'bus' AND status IS DISTINCT FROM 'FAILED')
       OR (vertical = 'int_flight' AND order_id IS NOT NULL)
       OR (vertical = 'int_hotel' AND coalesce(fulfilled, FALSE))
       OR (vertical = 'train' AND day BETWEEN DATE '2023-07-01' AND DATE '2023-07-31')
),
{channel_labels}, {typed_ledger}, {spend_and_panel}, {report_cells}
SELECT vertical, channel, budget, orders, units, cpo, cpt, order_share FROM final WHERE vertical = 'Inthotel'
