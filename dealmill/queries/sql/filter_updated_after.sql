WITH messages AS (
    SELECT DISTINCT message_id, ingested_at, id, category, updated_at, ingested_at::DATE AS day
    FROM conform_deals
), visited AS (
    SELECT * EXCLUDE (day),
           (SELECT max(earlier.ingested_at) FROM messages AS earlier
            WHERE earlier.category = messages.category AND earlier.day < messages.day) AS last_visit
    FROM messages
)
SELECT * FROM visited WHERE last_visit IS NULL OR updated_at > last_visit
