WITH used AS (
  SELECT DISTINCT seq, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS kind, player_id, team, price, status, issued_at
  FROM commands
  WHERE lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) IN ('sell', 'mark', 'undo') AND player_id IS NOT NULL
    AND (lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) <> 'sell' OR (team IS NOT NULL AND price IS NOT NULL))
    AND (lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) <> 'mark' OR status IS NOT NULL)
),
u AS (SELECT * FROM used WHERE issued_at <= TIMESTAMPTZ '2026-03-08 12:00:00+00'),
sale AS (
  SELECT player_id, arg_max_null(CASE WHEN kind = 'sell' THEN team END, seq) AS owner,
         arg_max(CASE WHEN kind = 'sell' THEN price ELSE 0 END, seq) AS price
  FROM u WHERE kind IN ('sell', 'undo') GROUP BY player_id),
mark AS (
  SELECT player_id, arg_max(CASE WHEN kind = 'mark' THEN lower(status) ELSE 'regular' END, seq) AS status
  FROM u WHERE kind IN ('mark', 'undo') GROUP BY player_id)
SELECT l.player_id,
       CASE WHEN s.player_id IS NOT NULL THEN s.owner ELSE l.owner END AS owner,
       CAST(CASE WHEN s.player_id IS NOT NULL THEN s.price ELSE l.auction_price END AS BIGINT) AS auction_price,
       CASE WHEN m.player_id IS NOT NULL THEN m.status ELSE l.auction_status END AS auction_status
FROM ledger l LEFT JOIN sale s ON s.player_id = l.player_id LEFT JOIN mark m ON m.player_id = l.player_id
