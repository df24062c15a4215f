-- Per successful ticket landing: keys new, vanished, changed and unchanged against the previous one.
WITH runs AS (
    SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS prev_run_id
    FROM refresh_runs WHERE feed = 'tickets' AND status = 'success'
), firsts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, GUID ORDER BY page_no, page_pos, item_ord) AS rn
        FROM ticket_items WHERE GUID IS NOT NULL AND run_id IN (SELECT run_id FROM runs)
    ) WHERE rn = 1
), matched AS (
    SELECT n.run_id,
           (p.PO_ESP IS DISTINCT FROM n.PO_ESP OR p.discipline IS DISTINCT FROM n.discipline
            OR p.comment IS DISTINCT FROM n.comment OR p.Title IS DISTINCT FROM n.Title
            OR p.Priority IS DISTINCT FROM n.Priority OR p.Created IS DISTINCT FROM n.Created
            OR p.responsibleId IS DISTINCT FROM n.responsibleId OR p.closing_date IS DISTINCT FROM n.closing_date
            OR p.short_description IS DISTINCT FROM n.short_description
            OR p.Type_request IS DISTINCT FROM n.Type_request OR p.Status IS DISTINCT FROM n.Status
            OR p.applicantId IS DISTINCT FROM n.applicantId
            OR p.detailed_description IS DISTINCT FROM n.detailed_description) AS changed
    FROM runs r
    JOIN firsts n ON n.run_id = r.run_id
    JOIN firsts p ON p.run_id = r.prev_run_id AND p.GUID = n.GUID
)
SELECT r.run_id, r.prev_run_id,
       (SELECT count(*) FROM firsts n WHERE n.run_id = r.run_id) - coalesce(m.both_keys, 0) AS new_keys,
       coalesce((SELECT count(*) FROM firsts p WHERE p.run_id = r.prev_run_id), 0) - coalesce(m.both_keys, 0)
           AS vanished_keys,
       coalesce(m.changed_keys, 0) AS changed_keys,
       coalesce(m.both_keys, 0) - coalesce(m.changed_keys, 0) AS unchanged_keys
FROM runs r
LEFT JOIN (SELECT run_id, count(*) AS both_keys, count(*) FILTER (WHERE changed) AS changed_keys
           FROM matched GROUP BY run_id) m ON m.run_id = r.run_id
