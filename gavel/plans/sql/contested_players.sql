WITH b AS (SELECT DISTINCT bid_id, player_id, team, price FROM bids),
p AS (SELECT player_id, COUNT(DISTINCT team) AS teams, COUNT(*) AS bids, MAX(price) AS top_price
      FROM b GROUP BY player_id)
SELECT CAST(row_number() OVER (ORDER BY teams DESC, bids DESC, player_id) AS INTEGER) AS rank,
       player_id, teams, bids, top_price
FROM p ORDER BY teams DESC, bids DESC, player_id LIMIT 100
