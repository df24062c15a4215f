-- Ticket work items in the target whose key is absent from the current landing.
WITH current_run AS (
    SELECT max(run_id) AS run_id FROM refresh_runs WHERE feed = 'tickets' AND status = 'success'
), landing AS (
    SELECT row_number() OVER (ORDER BY page_no, page_pos, item_ord) AS src_ord, *
    FROM ticket_items WHERE run_id = (SELECT run_id FROM current_run)
)
SELECT w.guid, w.title, w.status FROM work_items w
WHERE w.title IS DISTINCT FROM 'BIM_Семейства'
  AND NOT EXISTS (SELECT 1 FROM landing l WHERE l.GUID = w.guid)
