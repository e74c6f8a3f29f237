WITH used AS (
  SELECT DISTINCT seq, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS kind, player_id, team, price, status, issued_at
  FROM commands
  WHERE lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) IN ('sell', 'mark', 'undo') AND player_id IS NOT NULL
    AND (lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) <> 'sell' OR (team IS NOT NULL AND price IS NOT NULL))
    AND (lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) <> 'mark' OR status IS NOT NULL)
),
e AS (SELECT seq, player_id, kind, team, price,
             lag(kind) OVER w AS pkind, lag(seq) OVER w AS pseq, lag(team) OVER w AS pteam
      FROM used WHERE kind IN ('sell', 'undo')
      WINDOW w AS (PARTITION BY player_id ORDER BY seq))
SELECT seq, player_id, pseq AS previous_seq, pteam AS previous_team, team, price
FROM e WHERE kind = 'sell' AND pkind = 'sell'
