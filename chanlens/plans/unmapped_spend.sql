-- July 2023 spend whose action has no exactly equal channel-map row.
WITH {typed_ledger}
SELECT t.product, t.action, count(*) AS rows, CAST(10 * sum(t.cost) AS DECIMAL(22, 2)) AS cost
FROM typed t
WHERE t.day BETWEEN DATE '2023-07-01' AND DATE '2023-07-31'
  AND NOT EXISTS (SELECT 1 FROM channel_map m WHERE m.action_in_channels = t.action)
GROUP BY t.product, t.action
