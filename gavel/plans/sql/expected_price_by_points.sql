WITH s AS (SELECT CAST(round_even((CASE position WHEN 'Opener' THEN 100 WHEN 'Middle Order' THEN 75 WHEN 'Finisher' THEN 100 ELSE 0 END
      + CASE skill WHEN 'Batsman' THEN 100 WHEN 'Bowler' THEN 100 WHEN 'All Rounder' THEN 150 ELSE 0 END
      + CASE batting_level WHEN 'Beginner' THEN 25 WHEN 'Intermediate' THEN 50 WHEN 'Advanced' THEN 75 WHEN 'Expert' THEN 100 ELSE 0 END
      + CASE bowling_level WHEN 'Beginner' THEN 25 WHEN 'Intermediate' THEN 50 WHEN 'Advanced' THEN 75 WHEN 'Expert' THEN 100 ELSE 0 END
      + CASE bowler_type WHEN 'Fast' THEN 75 WHEN 'Medium' THEN 50 WHEN 'Spin' THEN 75 ELSE 0 END
      + CASE wicket_keeper WHEN 'Yes' THEN 50 WHEN 'No' THEN 0 ELSE 0 END) / 100.0, 0) * 100 AS BIGINT) AS points, auction_price
           FROM ledger WHERE owner IS NOT NULL AND auction_price IS NOT NULL)
SELECT points, COUNT(*) AS sales, CAST(quantile_cont(auction_price, 0.5) AS DOUBLE) AS median_price,
       MIN(auction_price) AS min_price, MAX(auction_price) AS max_price
FROM s GROUP BY points
