SELECT player_id, name, auction_status
FROM ledger WHERE auction_status IS DISTINCT FROM 'prime'
