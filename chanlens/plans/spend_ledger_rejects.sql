-- Non-blank ledger rows whose date or cost cannot be read, with the reason.
WITH checked AS (
    SELECT entry_date, action_in_channels, product, cost_tt,
           regexp_replace(entry_date, '\s', '', 'g') = '' OR regexp_replace(cost_tt, '\s', '', 'g') = '' AS blank,
           NOT (regexp_full_match(entry_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                AND TRY_CAST(entry_date AS DATE) IS NOT NULL) AS bad_date,
           NOT regexp_full_match(
               regexp_replace(regexp_replace(cost_tt, ',', '', 'g'), '^\s+|\s+$', '', 'g'),
               '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') AS bad_cost
    FROM spend_ledger
)
SELECT entry_date, action_in_channels, product, cost_tt,
       CASE WHEN bad_date AND bad_cost THEN 'both' WHEN bad_date THEN 'date' ELSE 'cost' END AS reason
FROM checked
WHERE NOT blank AND (bad_date OR bad_cost)
