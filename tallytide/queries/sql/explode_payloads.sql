SELECT response_id, element_index, ts, group_name, cnt
FROM $answer_facts
