-- perplexity: exp of the mean loss over every token
WITH t AS (SELECT unnest(nll) AS x FROM qa_tokens WHERE nll IS NOT NULL)
SELECT exp(sum(x) / nullif(count(x), 0)) AS perplexity, count(x)::BIGINT AS n_tokens FROM t
