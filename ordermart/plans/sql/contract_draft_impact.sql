-- The messages and senders that each proposed rule, and its whole draft, would reject.
SELECT rule_id, draft_name,
       (SELECT count(*) FROM draft_breaches b WHERE b.rule_id = r.rule_id) AS rejected,
       (SELECT count(DISTINCT msg_key) FROM draft_breaches b WHERE b.rule_id = r.rule_id) AS senders,
       (SELECT count(DISTINCT message_id) FROM draft_breaches b WHERE b.draft_name = r.draft_name) AS draft_rejected
FROM contract_drafts r
