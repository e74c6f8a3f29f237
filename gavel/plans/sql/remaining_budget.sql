WITH known AS (SELECT team_name AS team FROM teams UNION SELECT team FROM budgets),
spend AS (SELECT owner AS team, COALESCE(SUM(auction_price), 0) AS spent FROM ledger WHERE owner IS NOT NULL GROUP BY owner)
SELECT k.team, CAST(COALESCE(b.budget, 20000) AS BIGINT) AS budget,
       CAST(COALESCE(s.spent, 0) AS BIGINT) AS spent,
       CAST(COALESCE(b.budget, 20000) - COALESCE(s.spent, 0) AS BIGINT) AS remaining
FROM known k LEFT JOIN budgets b ON b.team = k.team LEFT JOIN spend s ON s.team = k.team
