-- stack_text_columns: inputs in row_id order, then outputs
WITH r AS (SELECT row_id, input, output, row_number() OVER (ORDER BY row_id) AS k FROM qa_records),
     n AS (SELECT count(*) AS n FROM qa_records)
SELECT k AS pos, row_id, 'input' AS field, input AS text FROM r
UNION ALL
SELECT k + n AS pos, row_id, 'output' AS field, output AS text FROM r, n
