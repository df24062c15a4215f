-- The first row of each GUID of the current landing (NULL keys form one group).
WITH current_run AS (
    SELECT max(run_id) AS run_id FROM refresh_runs WHERE feed = 'tickets' AND status = 'success'
), landing AS (
    SELECT row_number() OVER (ORDER BY page_no, page_pos, item_ord) AS src_ord, *
    FROM ticket_items WHERE run_id = (SELECT run_id FROM current_run)
), ranked AS (
    SELECT GUID, src_ord, Title, row_number() OVER (PARTITION BY GUID ORDER BY src_ord) AS rn FROM landing
)
SELECT GUID, src_ord, Title FROM ranked WHERE rn = 1
