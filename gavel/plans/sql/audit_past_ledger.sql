WITH used AS (
  SELECT DISTINCT seq, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS kind, player_id, team, price, status, issued_at
  FROM past_log
  WHERE lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) IN ('sell', 'mark', 'undo') AND player_id IS NOT NULL
    AND (lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) <> 'sell' OR (team IS NOT NULL AND price IS NOT NULL))
    AND (lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) <> 'mark' OR status IS NOT NULL)
),
u AS (SELECT * FROM used ),
sale AS (
  SELECT player_id, arg_max_null(CASE WHEN kind = 'sell' THEN team END, seq) AS owner,
         arg_max(CASE WHEN kind = 'sell' THEN price ELSE 0 END, seq) AS price
  FROM u WHERE kind IN ('sell', 'undo') GROUP BY player_id),
mark AS (
  SELECT player_id, arg_max(CASE WHEN kind = 'mark' THEN lower(status) ELSE 'regular' END, seq) AS status
  FROM u WHERE kind IN ('mark', 'undo') GROUP BY player_id),
expected AS (
  SELECT l.player_id, l.owner, s.owner AS expected_owner, l.auction_price, CAST(coalesce(s.price, 0) AS BIGINT) AS expected_price,
         l.auction_status, coalesce(m.status, 'regular') AS expected_status
  FROM past_ledger l LEFT JOIN sale s ON s.player_id = l.player_id LEFT JOIN mark m ON m.player_id = l.player_id)
SELECT * FROM expected
WHERE owner IS DISTINCT FROM expected_owner OR auction_price IS DISTINCT FROM expected_price
   OR auction_status IS DISTINCT FROM expected_status
