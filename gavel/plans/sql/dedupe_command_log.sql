SELECT DISTINCT seq, action, player_id, team, price, status, issued_at, received_at
FROM commands
