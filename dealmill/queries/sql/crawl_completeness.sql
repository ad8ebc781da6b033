WITH pages AS (
    SELECT regexp_replace(url, ';page=[0-9]+$', '') AS crawl_url, response_id, verdict, reported_total
    FROM feed_pages JOIN filter_usable_pages USING (response_id)
    WHERE regexp_matches(url, ';page=[0-9]+$')
)
SELECT crawl_url,
       count(DISTINCT response_id) AS responses,
       count(*) FILTER (verdict IN ('failed', 'bad_json')) AS bad_responses,
       min(reported_total) AS lowest_total,
       max(reported_total) AS highest_total,
       count(id) AS entries,
       count(DISTINCT id) AS unique_deals,
       entries - unique_deals AS duplicates,
       CASE WHEN highest_total IS NOT NULL THEN greatest(highest_total - unique_deals, 0) END AS missing
FROM pages LEFT JOIN flatten_deals USING (response_id)
GROUP BY crawl_url
