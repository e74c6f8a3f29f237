WITH listed AS (SELECT DISTINCT team_name AS name FROM teams),
unl_b AS (SELECT DISTINCT team AS name FROM budgets WHERE team NOT IN (SELECT name FROM listed)),
unl_o AS (SELECT DISTINCT owner AS name FROM ledger WHERE owner IS NOT NULL AND owner NOT IN (SELECT name FROM listed)),
issues AS (
  SELECT team_name AS name, 'listed_twice' AS issue FROM teams GROUP BY team_name HAVING COUNT(*) > 1
  UNION ALL SELECT name, 'no_budget' FROM listed WHERE name NOT IN (SELECT team FROM budgets)
  UNION ALL SELECT name, 'budget_unlisted' FROM unl_b
  UNION ALL SELECT name, 'owner_unlisted' FROM unl_o
  UNION ALL SELECT DISTINCT name, 'near_duplicate' FROM (SELECT name FROM unl_b UNION SELECT name FROM unl_o) x
     WHERE lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) IN (SELECT lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) FROM listed)),
cnt AS (SELECT owner AS name, COUNT(*) AS players FROM ledger WHERE owner IS NOT NULL GROUP BY owner)
SELECT i.name, i.issue, CAST(COALESCE(c.players, 0) AS BIGINT) AS players
FROM issues i LEFT JOIN cnt c ON c.name = i.name
