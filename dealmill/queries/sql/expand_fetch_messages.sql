WITH messages AS (
    SELECT message_id, [trim(piece, ' ') FOR piece IN string_split(payload, '=>')] AS pieces
    FROM topic_messages WHERE topic = 'deal_urls'
), lists AS (
    SELECT message_id, pieces[2] AS url, string_split(pieces[3][2:-2], ',') AS pages
    FROM messages
    WHERE len(pieces) = 3 AND pieces[2] <> ''
      AND regexp_full_match(pieces[3], '\[ *[0-9]{1,9} *(, *[0-9]{1,9} *)*\]')
)
SELECT message_id, slot, page, url || ';page=' || page AS page_url
FROM (
    SELECT message_id, url, generate_subscripts(pages, 1)::INT AS slot, unnest(pages)::INT AS page
    FROM lists
)
