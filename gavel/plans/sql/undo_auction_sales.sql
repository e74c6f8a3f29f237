WITH r AS (
  SELECT DISTINCT player_id FROM commands WHERE lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) = 'undo' AND player_id IS NOT NULL)
SELECT r.player_id,
       l.player_id IS NOT NULL AND (l.owner IS NOT NULL OR l.auction_price IS DISTINCT FROM 0
                OR l.auction_status IS DISTINCT FROM 'regular') AS modified
FROM r LEFT JOIN ledger l ON l.player_id = r.player_id
