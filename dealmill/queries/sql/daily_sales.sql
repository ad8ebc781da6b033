SELECT updated_at::DATE AS sale_date, category, provider_name, count(DISTINCT id) AS deals,
       sum(units)::BIGINT AS units, sum(units * price) AS revenue
FROM (
    SELECT *, number_sold - max(number_sold) OVER (
        PARTITION BY id ORDER BY updated_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS units
    FROM deal_versions
    WHERE updated_at != TIMESTAMP '2016-01-15'
)
WHERE units > 0
GROUP BY ALL
