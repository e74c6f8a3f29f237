WITH c AS (SELECT DISTINCT seq, player_id, issued_at, received_at FROM commands),
o AS (SELECT a.seq, COUNT(*) AS overtaken_by
      FROM c a JOIN c b ON b.seq > a.seq AND b.received_at < a.received_at
      GROUP BY a.seq)
SELECT c.seq, c.player_id,
       CAST(floor(epoch(c.received_at) - epoch(c.issued_at)) AS BIGINT) AS delay_seconds,
       o.overtaken_by
FROM c JOIN o ON o.seq = c.seq
