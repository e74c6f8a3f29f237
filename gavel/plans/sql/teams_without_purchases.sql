SELECT DISTINCT team_name AS team FROM teams
WHERE team_name NOT IN (SELECT owner FROM ledger WHERE owner IS NOT NULL)
