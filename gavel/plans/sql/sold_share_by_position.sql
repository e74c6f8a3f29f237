SELECT position, COUNT(*) AS players, COUNT(*) FILTER (WHERE owner IS NOT NULL) AS sold,
       COUNT(*) FILTER (WHERE owner IS NOT NULL) / COUNT(*) AS sold_share
FROM ledger GROUP BY position
