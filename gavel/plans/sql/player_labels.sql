SELECT player_id,
       CASE WHEN owner IS NULL
            THEN COALESCE(name, '') || ' (Flat No: ' || COALESCE(CAST(flat_no AS VARCHAR), '') || ')'
            ELSE COALESCE(name, '') || ' (Team: ' || owner || ', Price: ' || COALESCE(CAST(auction_price AS VARCHAR), '') || ')'
       END AS label
FROM ledger
