SELECT auction_status, COUNT(*) AS unsold_players,
       CAST(CASE auction_status WHEN 'prime' THEN 1 WHEN 'regular' THEN 2 WHEN 'end' THEN 3 END AS INTEGER) AS tier_rank
FROM ledger WHERE owner IS NULL GROUP BY auction_status
