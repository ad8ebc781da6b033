WITH likes AS (
    SELECT user_id, deal_id, count(*) OVER (PARTITION BY deal_id) AS likers
    FROM usable_interactions WHERE action_type <> 'view' AND deal_id IS NOT NULL
    GROUP BY user_id, deal_id
), pairs AS (
    SELECT a.deal_id, b.deal_id AS other_deal_id, a.likers * b.likers AS both_likers,
           count(*) AS shared_users
    FROM likes AS a JOIN likes AS b ON a.user_id = b.user_id AND a.deal_id <> b.deal_id
    GROUP BY ALL
)
SELECT deal_id,
       row_number() OVER (
           PARTITION BY deal_id
           ORDER BY shared_users * shared_users / both_likers DESC, other_deal_id)::INT AS position,
       other_deal_id, shared_users, shared_users / sqrt(both_likers) AS similarity
FROM pairs
QUALIFY position <= 10
