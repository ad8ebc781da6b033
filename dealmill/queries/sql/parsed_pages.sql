-- Each feed response with its body as JSON, if it succeeded and is one JSON object.
SELECT *,
       CASE WHEN json_type(page, '$.query.total') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(page ->> '$.query.total' AS BIGINT) END AS reported_total
FROM (
    SELECT response_id, url, fetched_at, status,
           CASE WHEN status < 400 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
                THEN TRY_CAST(body AS JSON) END AS page
    FROM feed_pages
)
