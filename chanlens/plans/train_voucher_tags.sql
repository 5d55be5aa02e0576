-- Each distinct lower-cased train voucher code with its dictionary tag and ticket count.
WITH lookup AS (
    SELECT substr(lower(discountcode), 1, 5) AS prefix, arg_max(discountcategory, seq) AS category
    FROM voucher_codes GROUP BY 1
), codes AS (
    SELECT lower(discount_code) AS code, count(*) AS tickets
    FROM train_tickets WHERE discount_code IS NOT NULL GROUP BY 1
)
SELECT c.code, l.category AS tag, c.tickets
FROM codes c LEFT JOIN lookup l ON substr(c.code, 1, 5) = l.prefix
