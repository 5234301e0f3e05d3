-- token_counts: runs of letters/digits plus single other non-space characters, per field
WITH c AS (
  SELECT row_id,
    coalesce(len(regexp_extract_all(instruction, '[\p{L}\p{N}]+|[^\p{L}\p{N}\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')), 0)::BIGINT AS instruction_tokens,
    coalesce(len(regexp_extract_all(input, '[\p{L}\p{N}]+|[^\p{L}\p{N}\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')), 0)::BIGINT AS input_tokens,
    coalesce(len(regexp_extract_all(output, '[\p{L}\p{N}]+|[^\p{L}\p{N}\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')), 0)::BIGINT AS output_tokens
  FROM qa_records
)
SELECT row_id, instruction_tokens, input_tokens, output_tokens,
       instruction_tokens + input_tokens + output_tokens AS total_tokens
FROM c
