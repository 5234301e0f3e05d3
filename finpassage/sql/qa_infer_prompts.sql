-- infer_prompts: chat template without the answer, stop string kept
SELECT row_id,
  '<<SYS>>' || coalesce(instruction, '') || '<</SYS>>' || coalesce(chat_history, '') || '<s>[INST]'
    || coalesce(input, '') || '[/INST]' || '</s>' AS prompt,
  coalesce(instruction, '') AS instruction, coalesce(chat_history, '') AS chat_history,
  coalesce(input, '') AS question, '' AS answer
FROM qa_records
