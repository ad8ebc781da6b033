WITH words AS (
    SELECT message_id, slot,
           CASE WHEN slot = max(slot) OVER event AND count(*) OVER event > 1 THEN 'and ' ELSE '' END
               || coalesce(label, category) AS word
    FROM explode_subscriptions LEFT JOIN categories ON slug = category
    WINDOW event AS (PARTITION BY message_id)
)
SELECT message_id, full_name, time_text, iso_time,
       coalesce(string_agg(word, ', ' ORDER BY slot), '') AS categories_text
FROM valid_events JOIN compact_timestamps USING (message_id) LEFT JOIN words USING (message_id)
GROUP BY ALL
