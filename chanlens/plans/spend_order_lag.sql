-- Correlation of a day's spend with the orders up to 14 days later, on complete calendars.
WITH {conformed_exports}, {train_tags}, {all_kept_sales}, {channel_labels}, {typed_ledger},
counted AS (
    SELECT vertical, day, count(DISTINCT order_id) AS orders FROM attributed
    WHERE day IS NOT NULL AND order_id IS NOT NULL GROUP BY ALL
), timeline AS (
    SELECT s.vertical, CAST(s.d AS DATE) AS day, coalesce(orders, 0) AS orders
    FROM (SELECT vertical, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS d
          FROM counted GROUP BY vertical) s
    LEFT JOIN counted c ON c.vertical = s.vertical AND c.day = s.d
), products(product, vertical) AS (
    VALUES ('Domestic Hotel', 'hotel'), ('Domestic Flight', 'flight'), ('Bus', 'bus'),
           ('Int. Flight', 'int_flight'), ('Int. Hotel', 'int_hotel'), ('Train', 'train')
), spent AS (
    SELECT vertical, m.channel_type AS channel, day, CAST(sum(cost) AS DOUBLE) * 10 AS spend
    FROM typed JOIN channel_map m ON action = m.action_in_channels JOIN products USING (product)
    JOIN timeline USING (vertical, day)
    WHERE m.channel_type IN ('display', 'sms', 'seo', 'pr', 'social', 'offline') GROUP BY ALL
), paired AS (
    SELECT t.vertical, c.channel, lag, coalesce(s.spend, 0) AS spend, later.orders
    FROM timeline t JOIN (SELECT DISTINCT vertical, channel FROM spent) c USING (vertical)
    CROSS JOIN (SELECT CAST(unnest(range(15)) AS INTEGER) AS lag)
    LEFT JOIN spent s ON s.vertical = t.vertical AND s.channel = c.channel AND s.day = t.day
    LEFT JOIN timeline later ON later.vertical = t.vertical AND later.day = t.day + lag
)
SELECT vertical, channel, lag, count(orders) AS days,
       CASE WHEN count(orders) >= 3 AND min(orders) < max(orders)
             AND min(spend) FILTER (WHERE orders IS NOT NULL) < max(spend) FILTER (WHERE orders IS NOT NULL)
            THEN corr(spend, orders) END AS correlation
FROM paired GROUP BY ALL
