-- Subscription rows with a name and a real time, and the categories that they mention.
SELECT *, try_strptime(sent_time::VARCHAR, '%Y%m%d%H%M%S') AS event_time,
       coalesce([slug FOR slug IN subscribed_to IF slug <> ''], []) AS mentioned
FROM subscriptions
WHERE full_name <> '' AND sent_time BETWEEN 10000000000000 AND 99999999999999
  AND event_time IS NOT NULL
