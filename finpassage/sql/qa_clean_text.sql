-- clean_qa_text: newlines and no-break spaces to spaces, space runs to one, ends stripped
WITH f AS (
  SELECT row_id, instruction AS a, input AS b, output AS c, chat_history AS d FROM qa_records
)
SELECT row_id,
  regexp_replace(regexp_replace(regexp_replace(a, '[\n\x{A0}]', ' ', 'g'), ' {2,}', ' ', 'g'),
    '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS instruction,
  regexp_replace(regexp_replace(regexp_replace(b, '[\n\x{A0}]', ' ', 'g'), ' {2,}', ' ', 'g'),
    '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS input,
  regexp_replace(regexp_replace(regexp_replace(c, '[\n\x{A0}]', ' ', 'g'), ' {2,}', ' ', 'g'),
    '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS output,
  regexp_replace(regexp_replace(regexp_replace(d, '[\n\x{A0}]', ' ', 'g'), ' {2,}', ' ', 'g'),
    '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS chat_history
FROM f
