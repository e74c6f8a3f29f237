SELECT owner, skill, COUNT(*) AS players
FROM ledger WHERE owner IS NOT NULL GROUP BY owner, skill
