-- Ledger spend per product and channel type, July 2023, every matching map row counted.
WITH {typed_ledger}
SELECT t.product, m.channel_type AS channel, count(*) AS rows,
       CAST(10 * sum(t.cost) AS DECIMAL(22, 2)) AS cost
FROM typed t JOIN channel_map m ON t.action = m.action_in_channels
WHERE t.day BETWEEN DATE '2023-07-01' AND DATE '2023-07-31'
GROUP BY t.product, m.channel_type
