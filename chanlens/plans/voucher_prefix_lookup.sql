-- One category per lower-cased five-character code prefix; the row with the largest seq wins.
SELECT substr(lower(discountcode), 1, 5) AS prefix, arg_max(discountcategory, seq) AS category
FROM voucher_codes
GROUP BY 1
