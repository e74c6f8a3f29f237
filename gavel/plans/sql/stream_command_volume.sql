WITH c AS (SELECT DISTINCT seq, action, issued_at FROM commands)
SELECT to_timestamp(floor(epoch(issued_at) / 600) * 600) AS window_start,
       CASE WHEN lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) IN ('sell', 'mark', 'undo') THEN lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) ELSE 'other' END AS kind,
       COUNT(*) AS commands
FROM c GROUP BY 1, 2
