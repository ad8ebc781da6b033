SELECT time_bucket(INTERVAL 3 SECOND, event_time, TIMESTAMP '1970-01-01') AS window_start, category,
       count(*) AS mentions
FROM explode_subscriptions GROUP BY ALL
