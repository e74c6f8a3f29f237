SELECT player_id, name, flat_no
FROM ledger WHERE owner IS NULL AND skill = 'Batsman'
