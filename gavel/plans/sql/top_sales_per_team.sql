WITH s AS (
  SELECT owner, player_id, name, auction_price,
         row_number() OVER (PARTITION BY owner ORDER BY auction_price DESC, player_id) AS r
  FROM ledger WHERE owner IS NOT NULL AND auction_price IS NOT NULL)
SELECT owner, CAST(r AS INTEGER) AS sale_rank, player_id, name, auction_price FROM s WHERE r <= 3
