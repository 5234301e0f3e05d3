-- train_prompts: chat template with the answer
SELECT row_id,
  '<<SYS>>' || coalesce(instruction, '') || '<</SYS>>' || coalesce(chat_history, '') || '<s>[INST]'
    || coalesce(input, '') || '[/INST]' || coalesce(output, '') || '</s>' AS prompt,
  coalesce(instruction, '') AS instruction, coalesce(chat_history, '') AS chat_history,
  coalesce(input, '') AS question, coalesce(output, '') AS answer
FROM qa_records
