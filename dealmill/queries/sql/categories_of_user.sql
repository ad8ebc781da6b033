SELECT * FROM (
    SELECT full_name, list(category ORDER BY first_time, category) AS categories
    FROM users_of_category GROUP BY full_name
) JOIN (
    SELECT full_name, count(*) AS mentions, min(event_time) AS first_time, max(event_time) AS last_time
    FROM explode_subscriptions GROUP BY full_name
) USING (full_name)
