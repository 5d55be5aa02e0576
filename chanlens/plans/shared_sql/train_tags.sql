lookup AS (
    SELECT substr(lower(discountcode), 1, 5) AS prefix, arg_max(discountcategory, seq) AS category
    FROM voucher_codes GROUP BY 1
), tagged AS (
    SELECT c.* REPLACE (CASE WHEN c.vertical = 'train' THEN l.category ELSE c.tag END AS tag)
    FROM conformed c
    LEFT JOIN lookup l ON c.vertical = 'train' AND substr(c.code, 1, 5) = l.prefix
)
