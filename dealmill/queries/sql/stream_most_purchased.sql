WITH spread AS (
    SELECT window_start - to_seconds(unnest(range(0, 30, 3))) AS opens, category, mentions
    FROM trend_counts
)
SELECT opens AS window_start, opens + INTERVAL 30 SECOND AS window_end,
       row_number() OVER (PARTITION BY opens ORDER BY sum(mentions) DESC, category)::INT AS position,
       category, sum(mentions)::BIGINT AS purchases
FROM spread
GROUP BY opens, category
QUALIFY position <= 20
