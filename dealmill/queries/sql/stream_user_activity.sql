SELECT window_start, category, strftime(window_start, '%Y%m%d%H%M%S')::BIGINT AS ts, count(*) AS mentions
FROM (
    SELECT time_bucket(INTERVAL 3 SECOND, event_time, TIMESTAMP '1970-01-01') AS window_start,
           unnest(subscribed_to) AS category
    FROM stream_subscriptions
)
WHERE category <> ''
GROUP BY window_start, category
