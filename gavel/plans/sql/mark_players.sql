WITH m AS (
  SELECT player_id, arg_max(lower(status), seq) AS status
  FROM commands
  WHERE lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) = 'mark' AND player_id IS NOT NULL AND status IS NOT NULL
  GROUP BY player_id)
SELECT l.player_id, l.owner, l.auction_price,
       CASE WHEN m.player_id IS NOT NULL THEN m.status ELSE l.auction_status END AS auction_status
FROM ledger l LEFT JOIN m ON m.player_id = l.player_id
