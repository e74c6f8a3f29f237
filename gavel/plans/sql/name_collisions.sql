SELECT name, COUNT(*) AS players, MIN(player_id) AS first_player_id,
       COUNT(DISTINCT flat_no) AS flats
FROM ledger WHERE name IS NOT NULL GROUP BY name HAVING COUNT(*) > 1
