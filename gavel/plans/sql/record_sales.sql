WITH s AS (
  SELECT player_id, arg_max(team, seq) AS owner, arg_max(price, seq) AS price
  FROM commands
  WHERE lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) = 'sell' AND player_id IS NOT NULL AND team IS NOT NULL AND price IS NOT NULL
  GROUP BY player_id)
SELECT l.player_id,
       CASE WHEN s.player_id IS NOT NULL THEN s.owner ELSE l.owner END AS owner,
       CAST(CASE WHEN s.player_id IS NOT NULL THEN s.price ELSE l.auction_price END AS BIGINT) AS auction_price,
       l.auction_status
FROM ledger l LEFT JOIN s ON s.player_id = l.player_id
