WITH used AS (
  SELECT DISTINCT seq, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS kind, player_id, team, price, status, issued_at
  FROM commands
  WHERE lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) IN ('sell', 'mark', 'undo') AND player_id IS NOT NULL
    AND (lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) <> 'sell' OR (team IS NOT NULL AND price IS NOT NULL))
    AND (lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) <> 'mark' OR status IS NOT NULL)
),
e AS (SELECT u.seq, u.player_id, u.issued_at,
             CASE WHEN u.kind = 'sell' THEN u.team END AS new_owner,
             CAST(CASE WHEN u.kind = 'sell' THEN u.price ELSE 0 END AS BIGINT) AS new_price,
             row_number() OVER w AS rn,
             lag(CASE WHEN u.kind = 'sell' THEN u.team END) OVER w AS p_owner,
             lag(CAST(CASE WHEN u.kind = 'sell' THEN u.price ELSE 0 END AS BIGINT)) OVER w AS p_price
      FROM used u WHERE u.kind IN ('sell', 'undo') AND u.player_id IN (SELECT player_id FROM ledger)
      WINDOW w AS (PARTITION BY u.player_id ORDER BY u.seq)),
m AS (SELECT e.seq, e.issued_at,
             CASE WHEN rn = 1 THEN l.owner ELSE p_owner END AS old_owner,
             CASE WHEN rn = 1 THEN COALESCE(l.auction_price, 0) ELSE p_price END AS old_price,
             new_owner, new_price
      FROM e JOIN ledger l ON l.player_id = e.player_id),
d AS (SELECT old_owner AS team, seq, issued_at, -old_price AS sd, -1 AS od FROM m WHERE old_owner IS NOT NULL
      UNION ALL
      SELECT new_owner, seq, issued_at, new_price, 1 FROM m WHERE new_owner IS NOT NULL),
start AS (SELECT owner AS team, COALESCE(SUM(auction_price), 0) AS spend, COUNT(*) AS owned
          FROM ledger WHERE owner IS NOT NULL GROUP BY owner),
ds AS (SELECT team, seq, SUM(sd) AS sd FROM d GROUP BY team, seq),
run AS (SELECT ds.team, ds.seq,
               COALESCE(st.spend, 0) + SUM(ds.sd) OVER (PARTITION BY ds.team ORDER BY ds.seq) AS spend
        FROM ds LEFT JOIN start st ON st.team = ds.team),
bud AS (SELECT team, COALESCE(budget, 20000) AS budget FROM budgets),
s0 AS (SELECT st.team, CAST(NULL AS BIGINT) AS seq, st.spend, COALESCE(b.budget, 20000) AS budget
       FROM start st LEFT JOIN bud b ON b.team = st.team WHERE st.spend > COALESCE(b.budget, 20000)),
s1 AS (SELECT r.team, MIN(r.seq) AS seq FROM run r LEFT JOIN bud b ON b.team = r.team
       WHERE r.spend > COALESCE(b.budget, 20000) AND r.team NOT IN (SELECT team FROM s0) GROUP BY r.team)
SELECT team, seq, CAST(spend AS BIGINT) AS spend, CAST(budget AS BIGINT) AS budget FROM s0
UNION ALL
SELECT s1.team, s1.seq, CAST(r.spend AS BIGINT), CAST(COALESCE(b.budget, 20000) AS BIGINT)
FROM s1 JOIN run r ON r.team = s1.team AND r.seq = s1.seq LEFT JOIN bud b ON b.team = s1.team
