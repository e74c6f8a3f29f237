WITH used AS (
  SELECT DISTINCT seq, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS kind, player_id, team, price, status, issued_at
  FROM commands
  WHERE lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) IN ('sell', 'mark', 'undo') AND player_id IS NOT NULL
    AND (lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) <> 'sell' OR (team IS NOT NULL AND price IS NOT NULL))
    AND (lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) <> 'mark' OR status IS NOT NULL)
),
sale AS (
  SELECT player_id, arg_max_null(CASE WHEN kind = 'sell' THEN team END, seq) AS owner,
         arg_max(CASE WHEN kind = 'sell' THEN price ELSE 0 END, seq) AS price
  FROM used WHERE kind IN ('sell', 'undo') GROUP BY player_id),
r AS (SELECT CASE WHEN s.player_id IS NOT NULL THEN s.owner ELSE l.owner END AS owner,
             CASE WHEN s.player_id IS NOT NULL THEN s.price ELSE l.auction_price END AS price
      FROM ledger l LEFT JOIN sale s ON s.player_id = l.player_id),
g AS (SELECT owner AS team, COALESCE(SUM(price), 0) AS expenses FROM r WHERE owner IS NOT NULL GROUP BY owner)
SELECT g.team, CAST(g.expenses AS BIGINT) AS expenses, CAST(b.budget - g.expenses AS BIGINT) AS remaining
FROM g LEFT JOIN budgets b ON b.team = g.team
