-- One row per proposed rule and message that breaks it.
SELECT rule_id, draft_name, message_id, msg_key
FROM contract_drafts r JOIN parsed_messages m ON NOT list_contains(json_keys(m.event), r.field_name)
WHERE rule_kind = 'required'
UNION ALL
SELECT rule_id, draft_name, message_id, msg_key
FROM contract_drafts JOIN message_fields USING (field_name)
WHERE CASE rule_kind
    WHEN 'type' THEN CASE WHEN wanted_type = 'integer' THEN (number = floor(number)) IS NOT TRUE
                          WHEN wanted_type IN ('string', 'number', 'boolean', 'object', 'array', 'null')
                          THEN json_type <> wanted_type END
    WHEN 'minLength' THEN length(text) < lower_limit
    WHEN 'minimum' THEN number < lower_limit
    WHEN 'enum' THEN allowed_values IS NOT NULL AND list_contains(allowed_values, text) IS NOT TRUE END
