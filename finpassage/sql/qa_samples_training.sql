-- qa_samples: training scope keeps the answer
SELECT row_id, coalesce(instruction, '') AS instruction, coalesce(chat_history, '') AS chat_history,
       coalesce(input, '') AS question, coalesce(output, '') AS answer
FROM qa_records
