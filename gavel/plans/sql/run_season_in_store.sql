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
  FROM u WHERE kind IN ('mark', 'undo') GROUP BY player_id)
SELECT r.player_id, r.name,
       CAST(round_even((CASE r.position WHEN 'Opener' THEN 100 WHEN 'Middle Order' THEN 75 WHEN 'Finisher' THEN 100 ELSE 0 END
      + CASE r.skill WHEN 'Batsman' THEN 100 WHEN 'Bowler' THEN 100 WHEN 'All Rounder' THEN 150 ELSE 0 END
      + CASE r.batting_level WHEN 'Beginner' THEN 25 WHEN 'Intermediate' THEN 50 WHEN 'Advanced' THEN 75 WHEN 'Expert' THEN 100 ELSE 0 END
      + CASE r.bowling_level WHEN 'Beginner' THEN 25 WHEN 'Intermediate' THEN 50 WHEN 'Advanced' THEN 75 WHEN 'Expert' THEN 100 ELSE 0 END
      + CASE r.bowler_type WHEN 'Fast' THEN 75 WHEN 'Medium' THEN 50 WHEN 'Spin' THEN 75 ELSE 0 END
      + CASE r.wicket_keeper WHEN 'Yes' THEN 50 WHEN 'No' THEN 0 ELSE 0 END) / 100.0, 0) * 100 AS BIGINT) AS points,
       CASE WHEN l.player_id IS NOT NULL THEN s.owner END AS owner,
       CAST(CASE WHEN l.player_id IS NOT NULL AND s.player_id IS NOT NULL THEN s.price ELSE 0 END AS BIGINT) AS auction_price,
       CASE WHEN l.player_id IS NOT NULL AND m.player_id IS NOT NULL THEN m.status ELSE 'regular' END AS auction_status
FROM registrations r LEFT JOIN ledger l ON l.player_id = r.player_id
     LEFT JOIN sale s ON s.player_id = r.player_id LEFT JOIN mark m ON m.player_id = r.player_id
