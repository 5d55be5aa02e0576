spend AS (
    SELECT t.product, m.channel_type AS channel, 10 * sum(t.cost) AS cost
    FROM typed t JOIN channel_map m ON t.action = m.action_in_channels
    WHERE t.day BETWEEN DATE '2023-07-01' AND DATE '2023-07-31'
    GROUP BY t.product, m.channel_type
), panel AS (
    SELECT vertical, sum(conversions) AS p FROM panel_orders
    WHERE day BETWEEN DATE '2023-07-01' AND DATE '2023-07-31' GROUP BY vertical
)
