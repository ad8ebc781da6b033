SELECT category, count(*) AS users, count(*) FILTER (score >= 0.5) AS fans,
       count(*) FILTER (score = 1) AS buyers, fans / users AS fan_rate,
       buyers / nullif(fans, 0) AS buy_rate
FROM affinity_scores
GROUP BY category
