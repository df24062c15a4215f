-- Per ticket run: item, page, NULL-key and repeated-key counts, and whether it may be applied.
WITH per_run AS (
    SELECT run_id, count(*) AS items, count(DISTINCT page_no) AS pages,
           count(*) FILTER (WHERE GUID IS NULL) AS null_guids
    FROM ticket_items GROUP BY run_id
), repeats AS (
    SELECT run_id, count(*) AS repeated_keys FROM (
        SELECT run_id, GUID FROM ticket_items WHERE GUID IS NOT NULL GROUP BY run_id, GUID HAVING count(*) > 1
    ) GROUP BY run_id
)
SELECT r.run_id, r.status,
       coalesce(p.items, 0) AS items, coalesce(p.pages, 0) AS pages, coalesce(p.null_guids, 0) AS null_guids,
       coalesce(k.repeated_keys, 0) AS repeated_keys,
       (r.status = 'success' AND coalesce(p.items, 0) > 0) AS applicable
FROM refresh_runs r
LEFT JOIN per_run p ON p.run_id = r.run_id
LEFT JOIN repeats k ON k.run_id = r.run_id
WHERE r.feed = 'tickets'
