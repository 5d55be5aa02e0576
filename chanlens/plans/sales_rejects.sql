-- Conformed rows without an order id or a readable day.
WITH {conformed_exports}
SELECT vertical, order_id, raw_time,
       CASE WHEN order_id IS NULL AND day IS NULL THEN 'both'
            WHEN order_id IS NULL THEN 'order_id' ELSE 'time' END AS reason
FROM conformed WHERE order_id IS NULL OR day IS NULL
