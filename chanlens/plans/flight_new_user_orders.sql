-- Flight orders and tickets per label and new-user flag.
WITH {conformed_exports}, {train_tags}, {kept_sales}, {channel_labels}
SELECT label, new_user, count(DISTINCT order_id) AS orders, sum(units) AS tickets,
       count(DISTINCT order_id) / (SELECT count(DISTINCT order_id) FROM attributed a2
                                   WHERE a2.vertical = 'flight' AND a2.label = a.label) AS share
FROM attributed a WHERE vertical = 'flight' GROUP BY label, new_user
