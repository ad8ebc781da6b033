SELECT row_number() OVER (ORDER BY purchases DESC, category)::INT AS position, category,
       coalesce(label, category) AS label, purchases
FROM (
    SELECT subject AS category, sum(mentions)::BIGINT AS purchases
    FROM live_rows WHERE kind = 'trend' AND age_seconds < 30 GROUP BY ALL
) LEFT JOIN categories ON slug = category
QUALIFY position <= 20
