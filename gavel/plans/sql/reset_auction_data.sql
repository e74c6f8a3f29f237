SELECT player_id, CAST(NULL AS VARCHAR) AS owner, CAST(0 AS BIGINT) AS auction_price,
       'regular' AS auction_status
FROM ledger
