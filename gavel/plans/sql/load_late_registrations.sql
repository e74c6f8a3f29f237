SELECT player_id, name, owner, auction_price, auction_status FROM ledger
UNION ALL
SELECT player_id, name, CAST(NULL AS VARCHAR), CAST(0 AS BIGINT), 'regular'
FROM registrations WHERE player_id NOT IN (SELECT player_id FROM ledger)
