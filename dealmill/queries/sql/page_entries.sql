-- The entries of all pages whose deal is an object.
SELECT response_id, fetched_at, entry_no, entry -> 'deal' AS deal, entry -> '$.deal.merchant' AS merchant
FROM (
    SELECT response_id, fetched_at, unnest(entries) AS entry,
           generate_subscripts(entries, 1)::INT AS entry_no
    FROM (SELECT *, page -> '$.deals[*]' AS entries FROM parsed_pages)
)
WHERE json_type(entry, '$.deal') = 'OBJECT'
