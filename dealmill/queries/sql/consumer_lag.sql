SELECT topic, partition_no, count(*) AS produced, count(*) - count(consumed_at) AS unread,
       min(produced_at) FILTER (consumed_at IS NULL) AS oldest_unread,
       avg(epoch(consumed_at - produced_at)) AS mean_wait_seconds,
       max(epoch(consumed_at - produced_at)) AS longest_wait_seconds
FROM topic_messages
GROUP BY ALL
