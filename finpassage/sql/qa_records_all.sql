-- json_records_sink and dataset_publish: the records unchanged after the round trip
SELECT row_id, instruction, input, output, chat_history, split FROM qa_records
