-- The six exports as one conformed fact table.
WITH {conformed_exports}
SELECT vertical, order_id, sold_at, day, tag, code, discount, units, utm, sales_channel, status FROM conformed
