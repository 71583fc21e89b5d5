-- One row per rule with its attached account ids in stored order.
SELECT DISTINCT rule_id, platform, scope, list_transform(attachments, lambda a: a.account_id) AS account_ids
FROM engine_rules
