-- Actions listed on more than one channel-map row.
SELECT action_in_channels, count(*) AS rows, count(DISTINCT channel_type) AS channels
FROM channel_map
GROUP BY action_in_channels
HAVING count(*) > 1
