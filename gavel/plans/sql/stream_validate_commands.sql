WITH c AS (SELECT DISTINCT seq, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS kind, player_id, team, price, status FROM commands)
SELECT seq, reason FROM (
  SELECT seq,
         CASE WHEN kind IS NULL OR kind NOT IN ('sell', 'mark', 'undo') THEN 'bad_action'
              WHEN player_id IS NULL THEN 'no_player'
              WHEN player_id NOT IN (SELECT player_id FROM ledger) THEN 'unknown_player'
              WHEN kind = 'sell' AND team IS NULL THEN 'no_team'
              WHEN kind = 'sell' AND price IS NULL THEN 'no_price'
              WHEN kind = 'mark' AND status IS NULL THEN 'no_status'
         END AS reason
  FROM c) x
WHERE reason IS NOT NULL
