SELECT player_id, owner, auction_price, COALESCE(auction_status, 'regular') AS auction_status
FROM ledger
