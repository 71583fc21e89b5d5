-- Accounts of companies owning a rule.
WITH r AS (SELECT DISTINCT rule_id, platform, scope, attachments FROM engine_rules),
att AS (SELECT rule_id, platform, scope, unnest(CASE WHEN len(attachments) > 0 THEN list_transform(attachments, lambda a: a.account_id) ELSE [NULL::VARCHAR] END) AS account_id FROM r),
dr AS (SELECT DISTINCT rule_id, platform, scope FROM engine_rules),
acc AS (SELECT DISTINCT CAST(company_id AS VARCHAR) AS company_id, account_id, CASE WHEN platform = 'facebook_old' THEN 'facebook' ELSE platform END AS data_source FROM ad_accounts),
free AS (SELECT * FROM acc WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM att WHERE account_id IS NOT NULL)),
m AS (SELECT DISTINCT dr.rule_id, free.account_id, free.data_source, free.company_id FROM free JOIN dr ON dr.platform = free.data_source AND dr.scope = free.company_id)
SELECT * FROM acc WHERE company_id IN (SELECT scope FROM dr)
