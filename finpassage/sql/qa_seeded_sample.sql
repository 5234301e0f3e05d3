-- seeded_sample: first 100 rows ordered by md5('42:' || row_id), then row_id
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY md5('42:' || row_id::VARCHAR), row_id) AS pos, row_id, input, output
  FROM qa_records) WHERE pos <= 100
