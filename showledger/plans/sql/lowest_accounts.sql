-- The account that gives each anchor's team, line and mentor.
SELECT *
FROM dim_accounts
WHERE anchor_name IS NOT NULL
QUALIFY account_id = min(account_id) OVER (PARTITION BY anchor_name)
