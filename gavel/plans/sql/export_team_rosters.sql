SELECT l.owner AS team,
       CAST(row_number() OVER (PARTITION BY l.owner ORDER BY l.player_id) AS BIGINT) AS row_no,
       l.player_id, l.name, l.flat_no, l.skill, l.position, l.batting_level, l.bowling_level,
       l.bowler_type, l.wicket_keeper, CAST(round_even((CASE l.position WHEN 'Opener' THEN 100 WHEN 'Middle Order' THEN 75 WHEN 'Finisher' THEN 100 ELSE 0 END
      + CASE l.skill WHEN 'Batsman' THEN 100 WHEN 'Bowler' THEN 100 WHEN 'All Rounder' THEN 150 ELSE 0 END
      + CASE l.batting_level WHEN 'Beginner' THEN 25 WHEN 'Intermediate' THEN 50 WHEN 'Advanced' THEN 75 WHEN 'Expert' THEN 100 ELSE 0 END
      + CASE l.bowling_level WHEN 'Beginner' THEN 25 WHEN 'Intermediate' THEN 50 WHEN 'Advanced' THEN 75 WHEN 'Expert' THEN 100 ELSE 0 END
      + CASE l.bowler_type WHEN 'Fast' THEN 75 WHEN 'Medium' THEN 50 WHEN 'Spin' THEN 75 ELSE 0 END
      + CASE l.wicket_keeper WHEN 'Yes' THEN 50 WHEN 'No' THEN 0 ELSE 0 END) / 100.0, 0) * 100 AS BIGINT) AS points, l.auction_price
FROM ledger l
WHERE l.owner IN (SELECT team_name FROM teams)
