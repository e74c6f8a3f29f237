WITH used AS (
  SELECT DISTINCT seq, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS kind, player_id, team, price, status, issued_at
  FROM commands
  WHERE lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) IN ('sell', 'mark', 'undo') AND player_id IS NOT NULL
    AND (lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) <> 'sell' OR (team IS NOT NULL AND price IS NOT NULL))
    AND (lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) <> 'mark' OR status IS NOT NULL)
),
e AS (SELECT kind, team, lead(kind) OVER (PARTITION BY player_id ORDER BY seq) AS nkind
      FROM used WHERE kind IN ('sell', 'undo'))
SELECT team, COUNT(*) AS sells, COUNT(*) FILTER (WHERE nkind = 'undo') AS undone,
       COUNT(*) FILTER (WHERE nkind = 'undo') / COUNT(*) AS undo_rate
FROM e WHERE kind = 'sell' GROUP BY team
