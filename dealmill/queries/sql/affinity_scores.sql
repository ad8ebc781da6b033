SELECT user_id, category, score, count(*) AS interactions
FROM usable_interactions JOIN stream_affinity_scores USING (user_id, category)
GROUP BY ALL
