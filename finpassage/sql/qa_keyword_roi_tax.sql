-- keyword_filter: 'ROI' or 'tax' anywhere in question or answer, any case
SELECT row_id, instruction, input, output, chat_history FROM qa_records
WHERE coalesce(regexp_matches(input, '(?i)(ROI|tax)'), false) OR coalesce(regexp_matches(output, '(?i)(ROI|tax)'), false)
