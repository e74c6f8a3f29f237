WITH s AS (
  SELECT owner AS team, COALESCE(SUM(auction_price), 0) AS expenses
  FROM ledger WHERE owner IS NOT NULL GROUP BY owner),
t AS (SELECT DISTINCT team_name FROM teams)
SELECT s.team, CAST(s.expenses AS BIGINT) AS expenses,
       CAST(CASE WHEN t.team_name IS NOT NULL THEN 20000 - s.expenses END AS BIGINT) AS remaining
FROM s LEFT JOIN t ON s.team = t.team_name
