per_order AS (
    SELECT vertical, label, order_id,
           sum(DISTINCT CAST(discount AS DECIMAL(20, 2))) AS once,
           sum(CAST(discount AS DECIMAL(20, 2))) AS per_row, sum(units) AS units
    FROM attributed GROUP BY ALL
), lab AS (
    SELECT vertical, label, count(order_id) AS orders, sum(units) AS units,
           CASE WHEN vertical IN ('int_flight', 'train') THEN coalesce(sum(once), 0)
                WHEN vertical = 'hotel' THEN 10 * coalesce(sum(per_row), 0)
                ELSE coalesce(sum(per_row), 0) END AS d
    FROM per_order GROUP BY vertical, label
), tot AS (
    SELECT vertical, count(DISTINCT order_id) AS orders, sum(units) AS units,
           count(DISTINCT order_id) FILTER (WHERE in_cohort) AS c_orders,
           coalesce(sum(units) FILTER (WHERE in_cohort), 0.0) AS c_units
    FROM attributed GROUP BY vertical
), lines AS (
    SELECT * FROM (VALUES ('hotel', 'hotel', 'Domestic Hotel', 0),
                          ('flight', 'flight', 'Domestic Flight', 1), ('bus', 'bus', 'Bus', 2),
                          ('int_flight', 'int_flight', 'Int. Flight', 3),
                          ('int_hotel', 'Inthotel', 'Int. Hotel', 4), ('train', 'train', 'Train', 5),
                          ('brand', 'brand', 'Brand', 6)) v(k, name, product, vpos)
), layouts AS (
    SELECT * FROM (VALUES ('long', 'adwords', 0), ('long', 'loyalty', 1), ('long', 'crm', 2), ('long', 'campaign', 3), ('long', 'affiliate', 4), ('long', 'cross_sell', 5), ('long', 'other_voucher', 6), ('long', 'other', 7), ('long', 'pr', 8), ('long', 'sms', 9), ('long', 'social', 10), ('long', 'display', 11), ('long', 'seo', 12), ('long', 'offline', 13), ('long', 'total', 14), ('short', 'adwords', 0), ('short', 'loyalty', 1), ('short', 'crm', 2), ('short', 'campaign', 3), ('short', 'affiliate', 4), ('short', 'other_voucher', 5), ('short', 'display', 6), ('short', 'sms', 7), ('short', 'seo', 8), ('short', 'pr', 9), ('short', 'social', 10), ('short', 'other', 11), ('short', 'total', 12), ('short', 'offline', 13)) v(layout, channel, cpos)
), grid AS (
    SELECT l.*, c.channel, c.cpos
    FROM lines l JOIN layouts c
      ON c.layout = CASE WHEN l.k IN ('train', 'brand') THEN 'short' ELSE 'long' END
), cells AS (
    SELECT g.*, coalesce(s.cost, 0) AS s_cost, coalesce(lb.d, 0) AS d_cost,
           coalesce(lb.orders, 0) AS o, coalesce(lb.units, 0.0) AS u, coalesce(p.p, 0) AS pn,
           coalesce(t.orders, 0) AS ot, coalesce(t.units, 0.0) AS ut,
           CASE WHEN g.k IN ('hotel', 'flight') THEN t.c_units / nullif(t.c_orders, 0)
                ELSE coalesce(t.units, 0.0) / nullif(coalesce(t.orders, 0), 0) END AS basket,
           g.k = 'brand' OR (g.channel = 'cross_sell' AND g.k <> 'hotel') AS blank_row
    FROM grid g
    LEFT JOIN spend s ON s.product = g.product AND s.channel = g.channel
    LEFT JOIN lab lb ON lb.vertical = g.k
                    AND lb.label = CASE WHEN g.channel = 'other' THEN 'organic' ELSE g.channel END
    LEFT JOIN panel p ON p.vertical = g.k
    LEFT JOIN tot t ON t.vertical = g.k
), measured AS (
    SELECT *,
           CASE WHEN k = 'brand' THEN CASE WHEN channel IN ('display', 'sms', 'seo', 'pr', 'social',
                                                            'offline') THEN s_cost
                                           WHEN channel = 'other' THEN 0 END
                WHEN blank_row OR channel = 'total' THEN NULL
                WHEN channel = 'affiliate' THEN d_cost + s_cost
                WHEN channel IN ('loyalty', 'crm', 'campaign', 'cross_sell', 'other_voucher')
                    THEN d_cost
                WHEN channel = 'other' THEN 0
                ELSE s_cost END AS b0,
           CASE WHEN blank_row OR channel = 'offline' THEN NULL
                WHEN channel = 'adwords' THEN pn
                WHEN channel IN ('pr', 'sms', 'social', 'display', 'seo') THEN 0
                WHEN channel = 'total' THEN ot
                ELSE o END AS orders,
           CASE WHEN blank_row OR channel = 'offline' THEN NULL
                WHEN channel = 'adwords' THEN pn * basket
                WHEN channel IN ('pr', 'sms', 'social', 'display', 'seo') THEN 0.0
                WHEN channel = 'total' THEN ut
                ELSE u END AS units
    FROM cells
), budgeted AS (
    SELECT *,
           CASE WHEN channel = 'total'
                THEN sum(CASE WHEN channel <> 'total' THEN b0 END) OVER (PARTITION BY k)
                ELSE b0 END AS budget,
           coalesce(sum(CASE WHEN channel = 'offline' THEN b0 END) OVER (PARTITION BY k), 0)
               AS offline_budget
    FROM measured
), ratios AS (
    SELECT *,
           CAST(CASE WHEN channel = 'total' AND k IN ('hotel', 'flight')
                     THEN budget - offline_budget ELSE budget END AS DOUBLE) AS num,
           k = 'train' OR (k = 'int_hotel' AND channel <> 'total') AS zero_guard,
           blank_row OR channel = 'offline' AS no_ratio,
           channel IN ('pr', 'sms', 'social', 'display', 'seo', 'other') AS fixed_zero
    FROM budgeted
), report AS (
    SELECT vpos, cpos, k, name AS vertical, channel,
           CAST(budget AS DOUBLE) AS budget, CAST(orders AS BIGINT) AS orders,
           CAST(units AS DOUBLE) AS units,
           CASE WHEN no_ratio THEN NULL WHEN fixed_zero THEN 0.0
                WHEN orders = 0 THEN CASE WHEN zero_guard OR (channel = 'other_voucher'
                                               AND k IN ('hotel', 'flight', 'bus')) THEN 0.0 END
                ELSE num / orders END AS cpo,
           CASE WHEN no_ratio THEN NULL WHEN fixed_zero THEN 0.0
                WHEN units = 0 THEN CASE WHEN zero_guard THEN 0.0 END
                ELSE num / units END AS cpt,
           CASE WHEN no_ratio THEN NULL
                WHEN channel IN ('pr', 'sms', 'social', 'display', 'seo') THEN 0.0
                WHEN ot = 0 THEN CASE WHEN k = 'train' THEN 0.0 END
                ELSE CAST(orders AS DOUBLE) / ot END AS order_share
    FROM ratios
), final AS (
    SELECT vpos, cpos, vertical, channel,
           CASE WHEN k = 'train' THEN coalesce(budget, 0.0) ELSE budget END AS budget,
           CASE WHEN k = 'train' THEN coalesce(orders, 0) ELSE orders END AS orders,
           CASE WHEN k = 'train' THEN coalesce(units, 0.0) ELSE units END AS units,
           CASE WHEN k = 'train' THEN coalesce(cpo, 0.0) ELSE cpo END AS cpo,
           CASE WHEN k = 'train' THEN coalesce(cpt, 0.0) ELSE cpt END AS cpt,
           CASE WHEN k = 'train' THEN coalesce(order_share, 0.0) ELSE order_share END AS order_share
    FROM report
)
