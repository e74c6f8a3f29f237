WITH used AS (
  SELECT DISTINCT seq, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS kind, player_id, team, price, status, issued_at
  FROM commands
  WHERE lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) IN ('sell', 'mark', 'undo') AND player_id IS NOT NULL
    AND (lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) <> 'sell' OR (team IS NOT NULL AND price IS NOT NULL))
    AND (lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) <> 'mark' OR status IS NOT NULL)
)
SELECT player_id, COUNT(*) FILTER (WHERE kind = 'sell') AS sells,
       COUNT(*) FILTER (WHERE kind = 'undo') AS undos,
       COUNT(*) FILTER (WHERE kind = 'mark') AS marks,
       COUNT(DISTINCT CASE WHEN kind = 'sell' THEN team END) AS teams,
       MIN(issued_at) AS first_issued, MAX(issued_at) AS last_issued
FROM used GROUP BY player_id
