SELECT player_id, CASE WHEN name IN ('NA', '') THEN NULL ELSE name END AS name, flat_no, CASE WHEN age IN ('NA', '') THEN NULL ELSE age END AS age, CASE WHEN phone IN ('NA', '') THEN NULL ELSE phone END AS phone, CASE WHEN position IN ('NA', '') THEN NULL ELSE position END AS position, CASE WHEN skill IN ('NA', '') THEN NULL ELSE skill END AS skill, CASE WHEN batting_level IN ('NA', '') THEN NULL ELSE batting_level END AS batting_level, CASE WHEN bowling_level IN ('NA', '') THEN NULL ELSE bowling_level END AS bowling_level, CASE WHEN bowler_type IN ('NA', '') THEN NULL ELSE bowler_type END AS bowler_type, CASE WHEN wicket_keeper IN ('NA', '') THEN NULL ELSE wicket_keeper END AS wicket_keeper
FROM registrations
