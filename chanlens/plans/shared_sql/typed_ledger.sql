checked_ledger AS (
    SELECT entry_date, action_in_channels, product,
           regexp_replace(regexp_replace(cost_tt, ',', '', 'g'), '^\s+|\s+$', '', 'g') AS cost_text,
           regexp_replace(entry_date, '\s', '', 'g') = '' OR regexp_replace(cost_tt, '\s', '', 'g') = '' AS blank
    FROM spend_ledger
), typed AS (
    SELECT CAST(entry_date AS DATE) AS day, action_in_channels AS action, product,
           CAST(cost_text AS DECIMAL(20, 2)) AS cost
    FROM checked_ledger
    WHERE NOT blank
      AND regexp_full_match(entry_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND TRY_CAST(entry_date AS DATE) IS NOT NULL
      AND regexp_full_match(cost_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
)
