-- Label split across sales channels for hotel and flight.
WITH {conformed_exports}, {train_tags},
kept AS (
    SELECT *,
           translate(coalesce(tag, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS t,
           coalesce(regexp_full_match(utm, '\p{Nd}+'), FALSE) AS paid
    FROM tagged
    WHERE (vertical = 'hotel' AND TRUE AND sold_at BETWEEN TIMESTAMP '2023-07-01 00:00:00' AND TIMESTAMP '2023-07-31 00:00:00')
       OR (vertical = 'flight' AND status = 'issue-succeeded' AND TRUE AND sold_at BETWEEN TIMESTAMP '2023-07-01 00:00:00' AND TIMESTAMP '2023-07-31 00:00:00')
       OR (vertical = 'bus' AND status IS DISTINCT FROM 'FAILED')
       OR (vertical = 'int_flight' AND order_id IS NOT NULL)
       OR vertical = 'int_hotel'
       OR (vertical = 'train' AND day BETWEEN DATE '2023-07-01' AND DATE '2023-07-31')
),
{channel_labels}
SELECT vertical, sales_channel, label, count(DISTINCT order_id) AS orders, sum(units) AS units,
       CASE WHEN vertical = 'hotel' THEN coalesce(sales_channel IN ('web', 'android', 'ios', 'partner-wallet', 'telesales', 'pwa', 'mobile-carrier'), FALSE)
            ELSE coalesce(sales_channel IN ('web', 'android', 'ios', 'partner-wallet', 'unknown'), FALSE) END AS allowed
FROM attributed WHERE vertical IN ('hotel', 'flight') GROUP BY ALL
