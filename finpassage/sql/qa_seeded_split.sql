-- train_test_split: the first ceil(0.2 n) rows of the seed-42 order are test
WITH r AS (SELECT row_id, row_number() OVER (ORDER BY md5('42:' || row_id::VARCHAR), row_id) AS pos FROM qa_records),
     n AS (SELECT count(*) AS n FROM qa_records)
SELECT row_id, CASE WHEN pos <= ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM r, n
