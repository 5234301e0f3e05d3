-- head_samples: every record when no size is set
SELECT row_id, instruction, input, output, chat_history FROM qa_records
