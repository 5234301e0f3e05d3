-- dataset_split_scan: the train split
SELECT row_id, instruction, input, output, chat_history, split FROM qa_records WHERE split = 'train'
