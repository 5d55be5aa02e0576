-- Panel conversions per line scaled by the cohort or overall basket.
WITH {conformed_exports}, {train_tags}, {kept_sales}, {channel_labels},
totals AS (
    SELECT vertical, count(DISTINCT order_id) AS orders, sum(units) AS units,
           count(DISTINCT order_id) FILTER (WHERE in_cohort) AS cohort_orders,
           coalesce(sum(units) FILTER (WHERE in_cohort), 0.0) AS cohort_units
    FROM attributed GROUP BY vertical
), lines AS (
    SELECT * FROM (VALUES ('hotel', 'hotel'), ('flight', 'flight'), ('bus', 'bus'),
                          ('int_flight', 'int_flight'), ('int_hotel', 'Inthotel'),
                          ('train', 'train')) v(key, label)
), panel AS (
    SELECT vertical, sum(conversions) AS panel_orders FROM panel_orders
    WHERE day BETWEEN DATE '2023-07-01' AND DATE '2023-07-31' GROUP BY vertical
), basket AS (
    SELECT vertical, CASE WHEN vertical IN ('hotel', 'flight')
                          THEN cohort_units / nullif(cohort_orders, 0)
                          ELSE units / nullif(orders, 0) END AS basket
    FROM totals
)
SELECT l.label AS vertical, CAST(coalesce(p.panel_orders, 0) AS BIGINT) AS panel_orders, b.basket,
       coalesce(p.panel_orders, 0) * b.basket AS units
FROM lines l LEFT JOIN panel p ON p.vertical = l.key LEFT JOIN basket b ON b.vertical = l.key
