WITH g AS (
  SELECT player_id,
         MIN(player_id) OVER (PARTITION BY name, flat_no, age, phone, position, skill, batting_level, bowling_level, bowler_type, wicket_keeper) AS first_player_id,
         COUNT(*) OVER (PARTITION BY name, flat_no, age, phone, position, skill, batting_level, bowling_level, bowler_type, wicket_keeper) AS copies
  FROM registrations)
SELECT player_id, first_player_id, copies FROM g WHERE copies > 1
