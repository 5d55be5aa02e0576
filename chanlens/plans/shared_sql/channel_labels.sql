attributed AS (
    SELECT *, CASE
           WHEN vertical = 'hotel' THEN CASE
               WHEN contains(t, 'affiliate-guarantee') THEN 'guarantee_affiliate'
               WHEN contains(t, 'affiliate') THEN 'affiliate'
               WHEN contains(t, 'guarantee') AND paid THEN 'guarantee_adwords'
               WHEN contains(t, 'guarantee') THEN 'guarantee_organic'
               WHEN contains(t, 'cross') THEN 'cross_sell'
               WHEN contains(t, 'campaign') THEN 'campaign'
               WHEN contains(t, 'journey') THEN 'crm'
               WHEN contains(t, 'loyalty') THEN 'loyalty'
               WHEN code IS NOT NULL THEN 'other_voucher' ELSE 'organic' END
           WHEN vertical = 'flight' OR vertical = 'bus' THEN CASE
               WHEN vertical = 'bus' AND code IS NULL THEN 'organic'
               WHEN contains(t, 'affiliate') THEN 'affiliate'
               WHEN contains(t, 'campaign') THEN 'campaign'
               WHEN contains(t, 'journey') THEN 'crm'
               WHEN contains(t, 'loyalty') THEN 'loyalty'
               WHEN code IS NOT NULL THEN 'other_voucher' ELSE 'organic' END
           WHEN vertical = 'int_flight' OR vertical = 'train' THEN CASE
               WHEN code IS NULL THEN 'organic'
               WHEN contains(t, 'loyalty') THEN 'loyalty'
               WHEN contains(t, 'campaign') THEN 'campaign'
               WHEN contains(t, 'affiliate') THEN 'affiliate'
               WHEN contains(t, 'journey') THEN 'crm'
               ELSE 'other_voucher' END
           ELSE CASE
               WHEN discount = 0 THEN 'organic'
               WHEN contains(t, 'affiliate') THEN 'affiliate'
               WHEN contains(t, 'campaign') THEN 'campaign'
               WHEN contains(t, 'journey') THEN 'crm'
               WHEN starts_with(coalesce(code, ''), 'slih') AND code IS NOT NULL THEN 'loyalty'
               WHEN code IS NOT NULL THEN 'other_voucher' ELSE 'organic' END
       END AS label,
           ((vertical = 'hotel' AND paid AND (code IS NULL
              OR (contains(t, 'guarantee') AND NOT contains(t, 'affiliate-guarantee'))))
        OR (vertical = 'flight' AND paid)) AS in_cohort
    FROM kept
)
