-- Ledger rows (all eight columns as exact text) that occur more than once.
SELECT entry_date, action_in_channels, product, cost_tt, vendor, invoice_ref, note, entered_by,
       count(*) AS copies
FROM spend_ledger
GROUP BY ALL
HAVING count(*) > 1
