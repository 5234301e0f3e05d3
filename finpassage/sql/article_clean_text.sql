-- clean_news_text: headline and summary stripped, apostrophes repaired, non-ASCII removed
SELECT id, updated_at,
  regexp_replace(replace(replace(regexp_replace(headline, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '&apos;', ''''), chr(226) || chr(128) || chr(153), ''''), '[^\x00-\x7F]', '', 'g') AS headline,
  regexp_replace(replace(replace(regexp_replace(summary, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '&apos;', ''''), chr(226) || chr(128) || chr(153), ''''), '[^\x00-\x7F]', '', 'g') AS summary
FROM news_articles
