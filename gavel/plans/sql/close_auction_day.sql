WITH used AS (
  SELECT DISTINCT seq, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS kind, player_id, team, price, status, issued_at
  FROM commands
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
played AS (
  SELECT l.owner AS before, CASE WHEN s.player_id IS NOT NULL THEN s.owner ELSE l.owner END AS after,
         CASE WHEN s.player_id IS NOT NULL THEN s.price ELSE l.auction_price END AS price
  FROM ledger l LEFT JOIN sale s ON s.player_id = l.player_id),
listed AS (SELECT team_name AS team FROM teams UNION SELECT before FROM played UNION SELECT after FROM played)
SELECT t.team,
       (SELECT count(*) FROM played WHERE before = t.team) AS players_before,
       (SELECT count(*) FROM played WHERE after = t.team AND before IS DISTINCT FROM t.team) AS gained,
       (SELECT count(*) FROM played WHERE before = t.team AND after IS DISTINCT FROM t.team) AS lost,
       (SELECT count(*) FROM played WHERE after = t.team) AS players_after,
       CAST((SELECT coalesce(sum(price), 0) FROM played WHERE after = t.team) AS BIGINT) AS spent,
       CAST(coalesce((SELECT budget FROM budgets WHERE team = t.team), 20000)
          - (SELECT coalesce(sum(price), 0) FROM played WHERE after = t.team) AS BIGINT) AS remaining
FROM listed t WHERE t.team IS NOT NULL
