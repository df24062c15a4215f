-- Current-landing rows whose key is not blocked; blocked keys are the critical-priority work items.
WITH current_run AS (
    SELECT max(run_id) AS run_id FROM refresh_runs WHERE feed = 'tickets' AND status = 'success'
), landing AS (
    SELECT row_number() OVER (ORDER BY page_no, page_pos, item_ord) AS src_ord, *
    FROM ticket_items WHERE run_id = (SELECT run_id FROM current_run)
)
SELECT src_ord, GUID FROM landing l
WHERE l.GUID IS NULL
   OR NOT EXISTS (SELECT 1 FROM work_items w WHERE w.priority = 'Критический' AND w.guid = l.GUID)
