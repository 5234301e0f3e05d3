-- feed_to_document: title and content stripped, apostrophes repaired, non-ASCII removed
WITH c AS (
  SELECT item_id, md5(content) AS doc_id, date,
    regexp_replace(replace(replace(regexp_replace(title, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '&apos;', ''''), chr(226) || chr(128) || chr(153), ''''), '[^\x00-\x7F]', '', 'g') AS headline,
    regexp_replace(replace(replace(regexp_replace(content, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '&apos;', ''''), chr(226) || chr(128) || chr(153), ''''), '[^\x00-\x7F]', '', 'g') AS body
  FROM sentiment_feed)
SELECT item_id, doc_id, [headline, body] AS text, headline, date FROM c
