-- The twenty most-used voucher codes across all lines.
WITH {conformed_exports}
SELECT CAST(row_number() OVER (ORDER BY rows_approx DESC, code) AS INTEGER) AS rank, code,
       rows_approx
FROM (SELECT code, count(*) AS rows_approx FROM conformed WHERE code IS NOT NULL GROUP BY code)
ORDER BY rows_approx DESC, code LIMIT 20
