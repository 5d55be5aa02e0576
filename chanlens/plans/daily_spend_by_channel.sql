-- Ledger spend per day, product and channel type over the whole ledger.
WITH {typed_ledger}
SELECT t.day, t.product, m.channel_type AS channel, count(*) AS rows,
       CAST(10 * sum(t.cost) AS DECIMAL(22, 2)) AS cost
FROM typed t JOIN channel_map m ON t.action = m.action_in_channels
GROUP BY t.day, t.product, m.channel_type
