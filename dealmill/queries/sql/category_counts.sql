SELECT category, strftime(min(event_time), '%Y%m%d%H%M%S')::BIGINT AS ts, count(*) AS mentions
FROM explode_subscriptions GROUP BY category
