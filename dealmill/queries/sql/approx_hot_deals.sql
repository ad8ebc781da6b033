SELECT category, deal_id, count(*) AS estimate,
       (sum(count(*)) OVER (PARTITION BY category))::BIGINT AS category_total
FROM usable_interactions WHERE deal_id IS NOT NULL
GROUP BY category, deal_id
QUALIFY estimate * 100 >= category_total
