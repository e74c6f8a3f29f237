SELECT player_id, name, owner, auction_price, auction_status
FROM ledger WHERE auction_status = 'prime'
