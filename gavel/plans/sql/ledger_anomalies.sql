SELECT player_id, 'owner_not_a_team' AS reason FROM ledger
  WHERE owner IS NOT NULL AND owner NOT IN (SELECT team_name FROM teams)
UNION ALL SELECT player_id, 'sold_at_zero' FROM ledger WHERE owner IS NOT NULL AND auction_price = 0
UNION ALL SELECT player_id, 'unsold_with_price' FROM ledger WHERE owner IS NULL AND auction_price <> 0
UNION ALL SELECT player_id, 'price_missing' FROM ledger WHERE auction_price IS NULL
UNION ALL SELECT player_id, 'status_missing' FROM ledger WHERE auction_status IS NULL
UNION ALL SELECT player_id, 'unknown_status' FROM ledger
  WHERE auction_status IS NOT NULL AND auction_status NOT IN ('regular', 'prime', 'end-auction')
UNION ALL SELECT player_id, 'no_registration' FROM ledger
  WHERE player_id NOT IN (SELECT player_id FROM registrations)
