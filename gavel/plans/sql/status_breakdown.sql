SELECT auction_status, owner IS NOT NULL AS sold, COUNT(*) AS players
FROM ledger GROUP BY auction_status, owner IS NOT NULL
