-- The ten costliest voucher codes per line.
WITH {conformed_exports},
usage AS (
    SELECT vertical, code, count(*) AS rows, count(DISTINCT order_id) AS orders,
           sum(units) AS units, CAST(sum(CAST(discount AS DECIMAL(20, 2))) AS DOUBLE) AS discount
    FROM conformed WHERE code IS NOT NULL GROUP BY vertical, code
)
SELECT vertical, CAST(rank AS INTEGER) AS rank, code, discount, orders FROM (
    SELECT *, row_number() OVER (PARTITION BY vertical
                                 ORDER BY discount DESC NULLS LAST, code) AS rank
    FROM usage)
WHERE rank <= 10
