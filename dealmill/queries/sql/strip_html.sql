SELECT message_id, id,
       regexp_replace(
           coalesce(COLUMNS(['description', 'fine_print']), ''),
           '(?s)<!--.*?-->|(?i:<script[\s/>].*?</script\s*>|<style[\s/>].*?</style\s*>)'
               || '|<[a-zA-Z/!?][^>"'']*(?:(?:"[^"]*"|''[^'']*'')[^>"'']*)*>',
           '', 'g')
FROM wide_deals
