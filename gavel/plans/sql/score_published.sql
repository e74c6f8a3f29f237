WITH s AS (
  SELECT player_id, CAST((CASE position WHEN 'Opener' THEN 100 WHEN 'Middle Order' THEN 75 WHEN 'Finisher' THEN 100 ELSE 0 END
      + CASE skill WHEN 'Batsman' THEN 100 WHEN 'Bowler' THEN 100 WHEN 'All Rounder' THEN 150 ELSE 0 END
      + CASE batting_level WHEN 'Beginner' THEN 25 WHEN 'Intermediate' THEN 50 WHEN 'Advanced' THEN 75 WHEN 'Expert' THEN 100 ELSE 0 END
      + CASE WHEN skill IN ('Bowler', 'All Rounder') THEN CASE bowling_level WHEN 'Beginner' THEN 25 WHEN 'Intermediate' THEN 50 WHEN 'Advanced' THEN 75 WHEN 'Expert' THEN 100 ELSE 0 END ELSE 0 END
      + CASE WHEN skill IN ('Bowler', 'All Rounder') THEN CASE bowler_type WHEN 'Fast' THEN 75 WHEN 'Medium' THEN 50 WHEN 'Spin' THEN 75 ELSE 0 END ELSE 0 END
      + CASE wicket_keeper WHEN 'Yes' THEN 50 WHEN 'No' THEN 0 ELSE 0 END) AS BIGINT) AS published_raw, CAST(round_even((CASE position WHEN 'Opener' THEN 100 WHEN 'Middle Order' THEN 75 WHEN 'Finisher' THEN 100 ELSE 0 END
      + CASE skill WHEN 'Batsman' THEN 100 WHEN 'Bowler' THEN 100 WHEN 'All Rounder' THEN 150 ELSE 0 END
      + CASE batting_level WHEN 'Beginner' THEN 25 WHEN 'Intermediate' THEN 50 WHEN 'Advanced' THEN 75 WHEN 'Expert' THEN 100 ELSE 0 END
      + CASE bowling_level WHEN 'Beginner' THEN 25 WHEN 'Intermediate' THEN 50 WHEN 'Advanced' THEN 75 WHEN 'Expert' THEN 100 ELSE 0 END
      + CASE bowler_type WHEN 'Fast' THEN 75 WHEN 'Medium' THEN 50 WHEN 'Spin' THEN 75 ELSE 0 END
      + CASE wicket_keeper WHEN 'Yes' THEN 50 WHEN 'No' THEN 0 ELSE 0 END) / 100.0, 0) * 100 AS BIGINT) AS points
  FROM registrations)
SELECT player_id, published_raw,
       CAST(round_even(published_raw / 100.0, 0) * 100 AS BIGINT) AS published_points,
       points,
       CAST(round_even(published_raw / 100.0, 0) * 100 AS BIGINT) <> points AS differs
FROM s
