SELECT l.name, MIN(l.player_id) AS player_id, COUNT(*) AS matches
FROM ledger l
WHERE l.name IN (SELECT name FROM registrations WHERE name IS NOT NULL)
GROUP BY l.name
