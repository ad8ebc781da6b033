SELECT user_id,
       row_number() OVER (
           PARTITION BY user_id ORDER BY score DESC, discount_percentage DESC, price, id)::INT AS position,
       id AS deal_id, category, score, price, discount_percentage
FROM affinity_scores AS scores JOIN current_deals USING (category)
WHERE expires_at > (SELECT max(event_time) FROM usable_interactions)
  AND NOT EXISTS (
      SELECT 1 FROM usable_interactions AS done
      WHERE done.action_type = 'purchase' AND done.user_id = scores.user_id AND done.deal_id = id)
QUALIFY position <= 5
