WITH wt(col, key, weight) AS (VALUES
  ('position', 'Opener', 100),
  ('position', 'Middle Order', 75),
  ('position', 'Finisher', 100),
  ('skill', 'Batsman', 100),
  ('skill', 'Bowler', 100),
  ('skill', 'All Rounder', 150),
  ('batting_level', 'Beginner', 25),
  ('batting_level', 'Intermediate', 50),
  ('batting_level', 'Advanced', 75),
  ('batting_level', 'Expert', 100),
  ('bowling_level', 'Beginner', 25),
  ('bowling_level', 'Intermediate', 50),
  ('bowling_level', 'Advanced', 75),
  ('bowling_level', 'Expert', 100),
  ('bowler_type', 'Fast', 75),
  ('bowler_type', 'Medium', 50),
  ('bowler_type', 'Spin', 75),
  ('wicket_keeper', 'Yes', 50),
  ('wicket_keeper', 'No', 0)),
cells AS (
  SELECT player_id, 'position' AS col, position AS value FROM registrations
  UNION ALL SELECT player_id, 'skill' AS col, skill AS value FROM registrations
  UNION ALL SELECT player_id, 'batting_level' AS col, batting_level AS value FROM registrations
  UNION ALL SELECT player_id, 'bowling_level' AS col, bowling_level AS value FROM registrations
  UNION ALL SELECT player_id, 'bowler_type' AS col, bowler_type AS value FROM registrations
  UNION ALL SELECT player_id, 'wicket_keeper' AS col, wicket_keeper AS value FROM registrations),
f AS (SELECT col, lower(regexp_replace(key, '^\s+|\s+$', '', 'g')) AS fk, MIN(key) AS intended, MIN(weight) AS weight
      FROM wt GROUP BY col, lower(regexp_replace(key, '^\s+|\s+$', '', 'g')) HAVING COUNT(*) = 1)
SELECT c.player_id, c.col AS "column", c.value, f.intended, CAST(f.weight AS BIGINT) AS lost_points
FROM cells c JOIN f ON f.col = c.col AND f.fk = lower(regexp_replace(c.value, '^\s+|\s+$', '', 'g'))
WHERE c.value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM wt WHERE wt.col = c.col AND wt.key = c.value)
