-- Daily units per line from the exports, every filter but the window.
WITH {conformed_exports}, {train_tags},
{all_kept_sales},
{channel_labels}
SELECT vertical, day, sum(units) AS units FROM attributed WHERE day IS NOT NULL GROUP BY ALL
