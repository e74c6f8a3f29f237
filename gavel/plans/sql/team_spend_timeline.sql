WITH used AS (
  SELECT DISTINCT seq, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS kind, player_id, team, price, status, issued_at
  FROM commands
  WHERE lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) IN ('sell', 'mark', 'undo') AND player_id IS NOT NULL
    AND (lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) <> 'sell' OR (team IS NOT NULL AND price IS NOT NULL))
    AND (lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) <> 'mark' OR status IS NOT NULL)
),
hours AS (SELECT DISTINCT to_timestamp(floor(epoch(issued_at) / 3600) * 3600) AS hour FROM used),
ev AS (SELECT seq, player_id, issued_at, CASE WHEN kind = 'sell' THEN team END AS owner,
              CASE WHEN kind = 'sell' THEN price ELSE 0 END AS price
       FROM used WHERE kind IN ('sell', 'undo')),
last AS (SELECT h.hour, ev.player_id, arg_max_null(ev.owner, ev.seq) AS owner, arg_max(ev.price, ev.seq) AS price
         FROM hours h JOIN ev ON ev.issued_at < h.hour + INTERVAL 1 HOUR GROUP BY h.hour, ev.player_id),
state AS (SELECT h.hour, l.player_id,
                 CASE WHEN x.player_id IS NOT NULL THEN x.owner ELSE l.owner END AS owner,
                 CASE WHEN x.player_id IS NOT NULL THEN x.price ELSE l.auction_price END AS price
          FROM hours h CROSS JOIN ledger l
          LEFT JOIN last x ON x.hour = h.hour AND x.player_id = l.player_id)
SELECT hour, owner AS team, CAST(COALESCE(SUM(price), 0) AS BIGINT) AS expenses
FROM state WHERE owner IS NOT NULL GROUP BY hour, owner
