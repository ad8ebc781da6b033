SELECT topic, count(*) AS produced, count(consumed_at) AS consumed,
       coalesce(list_sort(list(DISTINCT partition_no) FILTER (consumed_at IS NOT NULL)), [])
           AS partitions_seen,
       min(produced_at) AS first_produced, min(consumed_at) AS started_at,
       floor((epoch_us(started_at) - epoch_us(first_produced)) / 1e6)::BIGINT AS startup_seconds
FROM topic_messages
GROUP BY topic
