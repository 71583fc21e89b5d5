-- Distinct account triples.
SELECT DISTINCT company_id, account_id, platform FROM ad_accounts
