WITH used AS (
  SELECT DISTINCT seq, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS kind, player_id, team, price, issued_at FROM commands),
moves AS (
  SELECT seq, player_id, issued_at, CASE WHEN kind = 'sell' THEN team END AS owner, CASE WHEN kind = 'sell' THEN price ELSE 0 END AS price
  FROM used WHERE kind = 'undo' OR (kind = 'sell' AND team IS NOT NULL AND price IS NOT NULL)
  UNION ALL
  SELECT -9223372036854775807, player_id, CAST('1900-01-01' AS TIMESTAMP), owner, auction_price FROM ledger),
held AS (
  SELECT player_id, owner, COALESCE(price, 0) AS price, issued_at AS since, lead(issued_at) OVER (PARTITION BY player_id ORDER BY seq) AS until
  FROM moves WHERE player_id IN (SELECT player_id FROM ledger)),
b AS (SELECT DISTINCT bid_id, player_id, team, price, placed_at FROM bids),
spent AS (
  SELECT b.bid_id, SUM(h.price) AS spent FROM b JOIN held h
  ON h.owner = b.team AND h.since <= b.placed_at AND (h.until IS NULL OR h.until > b.placed_at) GROUP BY b.bid_id),
judged AS (
  SELECT b.bid_id, b.player_id, b.team, b.price, h.owner,
         CASE WHEN l.player_id IS NOT NULL THEN CAST(round_even((CASE l.position WHEN 'Opener' THEN 100 WHEN 'Middle Order' THEN 75 WHEN 'Finisher' THEN 100 ELSE 0 END
      + CASE l.skill WHEN 'Batsman' THEN 100 WHEN 'Bowler' THEN 100 WHEN 'All Rounder' THEN 150 ELSE 0 END
      + CASE l.batting_level WHEN 'Beginner' THEN 25 WHEN 'Intermediate' THEN 50 WHEN 'Advanced' THEN 75 WHEN 'Expert' THEN 100 ELSE 0 END
      + CASE l.bowling_level WHEN 'Beginner' THEN 25 WHEN 'Intermediate' THEN 50 WHEN 'Advanced' THEN 75 WHEN 'Expert' THEN 100 ELSE 0 END
      + CASE l.bowler_type WHEN 'Fast' THEN 75 WHEN 'Medium' THEN 50 WHEN 'Spin' THEN 75 ELSE 0 END
      + CASE l.wicket_keeper WHEN 'Yes' THEN 50 WHEN 'No' THEN 0 ELSE 0 END) / 100.0, 0) * 100 AS BIGINT) END AS min_price,
         CAST(CASE WHEN b.team IS NOT NULL THEN COALESCE(bg.budget, 20000) - COALESCE(s.spent, 0) END AS BIGINT) AS max_price
  FROM b LEFT JOIN ledger l ON l.player_id = b.player_id
         LEFT JOIN held h ON h.player_id = b.player_id AND h.since <= b.placed_at AND (h.until IS NULL OR h.until > b.placed_at)
         LEFT JOIN budgets bg ON bg.team = b.team
         LEFT JOIN spent s ON s.bid_id = b.bid_id)
SELECT *, COALESCE(min_price IS NOT NULL AND owner IS NULL AND price BETWEEN min_price AND max_price, false) AS is_valid FROM judged
