WITH b AS (SELECT DISTINCT bid_id, player_id, team, price FROM bids),
spend AS (SELECT owner AS team, COALESCE(SUM(auction_price), 0) AS spent FROM ledger WHERE owner IS NOT NULL GROUP BY owner),
checked AS (
  SELECT b.bid_id, b.player_id, b.team, b.price,
         CASE WHEN l.player_id IS NOT NULL THEN CAST(round_even((CASE l.position WHEN 'Opener' THEN 100 WHEN 'Middle Order' THEN 75 WHEN 'Finisher' THEN 100 ELSE 0 END
      + CASE l.skill WHEN 'Batsman' THEN 100 WHEN 'Bowler' THEN 100 WHEN 'All Rounder' THEN 150 ELSE 0 END
      + CASE l.batting_level WHEN 'Beginner' THEN 25 WHEN 'Intermediate' THEN 50 WHEN 'Advanced' THEN 75 WHEN 'Expert' THEN 100 ELSE 0 END
      + CASE l.bowling_level WHEN 'Beginner' THEN 25 WHEN 'Intermediate' THEN 50 WHEN 'Advanced' THEN 75 WHEN 'Expert' THEN 100 ELSE 0 END
      + CASE l.bowler_type WHEN 'Fast' THEN 75 WHEN 'Medium' THEN 50 WHEN 'Spin' THEN 75 ELSE 0 END
      + CASE l.wicket_keeper WHEN 'Yes' THEN 50 WHEN 'No' THEN 0 ELSE 0 END) / 100.0, 0) * 100 AS BIGINT) END AS min_price,
         CAST(CASE WHEN b.team IS NOT NULL THEN COALESCE(bg.budget, 20000) - COALESCE(sp.spent, 0) END AS BIGINT) AS max_price
  FROM b LEFT JOIN ledger l ON l.player_id = b.player_id
         LEFT JOIN budgets bg ON bg.team = b.team
         LEFT JOIN spend sp ON sp.team = b.team),
v AS (SELECT *, COALESCE(price >= min_price AND price <= max_price, false) AS is_valid FROM checked)
SELECT team, COUNT(*) AS bids, COUNT(*) FILTER (WHERE is_valid) AS valid,
       COUNT(*) FILTER (WHERE min_price IS NULL) AS unknown_player,
       COUNT(*) FILTER (WHERE price < min_price) AS below_floor,
       COUNT(*) FILTER (WHERE price > max_price) AS over_budget,
       COUNT(*) FILTER (WHERE price IS NULL) AS no_price
FROM v GROUP BY team
