-- Tickets finished (closed or cancelled) in one successful landing and not finished in the next.
WITH runs AS (
    SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS prev_run_id
    FROM refresh_runs WHERE feed = 'tickets' AND status = 'success'
), firsts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, GUID ORDER BY page_no, page_pos, item_ord) AS rn
        FROM ticket_items WHERE GUID IS NOT NULL AND run_id IN (SELECT run_id FROM runs)
    ) WHERE rn = 1
)
SELECT r.run_id, r.prev_run_id, n.GUID AS guid, p.Status AS old_status, n.Status AS new_status
FROM runs r
JOIN firsts n ON n.run_id = r.run_id
JOIN firsts p ON p.run_id = r.prev_run_id AND p.GUID = n.GUID
WHERE p.Status IN ('Закрыта', 'Отменена')
  AND (n.Status IS NULL OR n.Status NOT IN ('Закрыта', 'Отменена'))
