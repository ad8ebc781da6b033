SELECT category, full_name, min(event_time) AS first_time,
       row_number() OVER (PARTITION BY category ORDER BY min(event_time), full_name) AS position
FROM explode_subscriptions GROUP BY category, full_name
