kept AS (
    SELECT *,
           translate(coalesce(tag, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS t,
           coalesce(regexp_full_match(utm, '\p{Nd}+'), FALSE) AS paid
    FROM tagged
    WHERE (vertical = 'hotel' AND sales_channel IN ('web', 'android', 'ios', 'partner-wallet', 'telesales', 'pwa', 'mobile-carrier'))
       OR (vertical = 'flight' AND status = 'issue-succeeded' AND sales_channel IN ('web', 'android', 'ios', 'partner-wallet', 'unknown'))
       OR (vertical = 'bus' AND status IS DISTINCT FROM 'FAILED')
       OR (vertical = 'int_flight' AND order_id IS NOT NULL)
       OR vertical IN ('int_hotel', 'train')
)
