WITH known AS (SELECT team_name AS team FROM teams UNION SELECT owner FROM ledger WHERE owner IS NOT NULL),
squad AS (
  SELECT team, COUNT(player_id) AS players,
         COUNT(CASE WHEN wicket_keeper = 'Yes' THEN 1 END) AS keepers, COUNT(CASE WHEN skill = 'Bowler' THEN 1 END) AS bowlers
  FROM known LEFT JOIN ledger ON owner = team GROUP BY team)
SELECT team, 'too_many_players' AS issue, players FROM squad WHERE players > 15
UNION ALL SELECT team, 'no_wicket_keeper', players FROM squad WHERE keepers = 0
UNION ALL SELECT team, 'no_bowler', players FROM squad WHERE bowlers = 0
