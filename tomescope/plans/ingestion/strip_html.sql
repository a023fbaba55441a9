-- uses: classified_responses
-- Knows the numeric entities and the commonest named ones.
WITH pages AS (
    SELECT fetch_id, nullif(json_extract_string(document, '$.description'), '') AS html
    FROM classified_responses
    WHERE reason IS NULL
), tokens AS (
    SELECT fetch_id,
           list_transform(
               regexp_split_to_array(
                   html,
                   '(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>'
                   || '|<[a-z](?:"[^"]*"|''[^'']*''|[^>])*>|<[/!?][^>]*>'),
               lambda piece: regexp_extract_all(piece, '&#?\w+;|&|[^&]+')) AS pieces
    FROM pages
), decoded AS (
    SELECT fetch_id,
           list_transform(pieces, lambda piece: array_to_string(list_transform(piece, lambda token:
               CASE WHEN regexp_full_match(token, '&#\d+;') THEN chr(token[3:-2]::INT)
                    WHEN regexp_full_match(token, '&#[xX][[:xdigit:]]+;') THEN chr(('0x' || token[4:-2])::INT)
                    ELSE coalesce(
                        chr(MAP {'&amp;': 38, '&lt;': 60, '&gt;': 62, '&quot;': 34, '&apos;': 39,
                                 '&nbsp;': 160, '&eacute;': 233, '&mdash;': 8212}[token]),
                        token)
               END), '')) AS pieces
    FROM tokens
)
SELECT fetch_id,
       CASE WHEN pieces IS NOT NULL THEN coalesce(array_to_string(list_filter(
           list_transform(pieces, lambda piece:
               regexp_replace(piece, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')),
           lambda piece: piece <> ''), ' '), '')
       END AS description
FROM decoded
