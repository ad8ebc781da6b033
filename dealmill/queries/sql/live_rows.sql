SELECT kind, subject, row_time,
       date_diff('second', row_time, (SELECT max(event_time) FROM valid_events)) AS age_seconds,
       mentions, purchased
FROM (
    SELECT 'trend' AS kind, category AS subject, window_start AS row_time, mentions FROM trend_counts
    UNION ALL BY NAME
    SELECT 'purchase' AS kind, full_name AS subject, event_time AS row_time, purchased
    FROM logged_purchases
)
WHERE age_seconds < CASE kind WHEN 'trend' THEN 120 ELSE 30 END
