WITH used AS (
  SELECT DISTINCT seq, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS kind, player_id, team, price, status, issued_at
  FROM commands
  WHERE lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) IN ('sell', 'mark', 'undo') AND player_id IS NOT NULL
    AND (lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) <> 'sell' OR (team IS NOT NULL AND price IS NOT NULL))
    AND (lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) <> 'mark' OR status IS NOT NULL)
),
e AS (SELECT u.seq, u.player_id, CASE WHEN u.kind = 'sell' THEN u.team END AS new_owner,
             row_number() OVER (PARTITION BY u.player_id ORDER BY u.seq) AS rn,
             lag(CASE WHEN u.kind = 'sell' THEN u.team END) OVER (PARTITION BY u.player_id ORDER BY u.seq) AS prev_owner
      FROM used u WHERE u.kind IN ('sell', 'undo') AND u.player_id IN (SELECT player_id FROM ledger))
SELECT e.seq, e.player_id,
       CASE WHEN e.rn = 1 THEN l.owner ELSE e.prev_owner END AS previous_owner,
       e.new_owner,
       (CASE WHEN e.rn = 1 THEN l.owner ELSE e.prev_owner END) IS DISTINCT FROM e.new_owner AS changed
FROM e JOIN ledger l ON l.player_id = e.player_id
