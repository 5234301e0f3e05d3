-- instruction_prompts: preamble and sections, train mode
SELECT row_id,
  'Below is an instruction that describes a task, paired with an input that provides further context. Write a response that appropriately completes the request.'
  || chr(10) || chr(10) || '### Instruction:' || chr(10) || coalesce(instruction, '')
  || chr(10) || chr(10) || '### Input:' || chr(10) || coalesce(input, '')
  || chr(10) || chr(10) || '### Response:' || chr(10) || coalesce(output, '') || '</s>' AS text
FROM qa_records
