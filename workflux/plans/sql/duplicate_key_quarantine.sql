-- Current-landing rows with a NULL key or a key already seen at a smaller position.
WITH current_run AS (
    SELECT max(run_id) AS run_id FROM refresh_runs WHERE feed = 'tickets' AND status = 'success'
), landing AS (
    SELECT row_number() OVER (ORDER BY page_no, page_pos, item_ord) AS src_ord, *
    FROM ticket_items WHERE run_id = (SELECT run_id FROM current_run)
), firsts AS (
    SELECT src_ord, GUID, min(src_ord) OVER (PARTITION BY GUID) AS first_ord FROM landing
)
SELECT src_ord, GUID,
       CASE WHEN GUID IS NULL THEN 'null_key' ELSE 'repeated_key' END AS reason,
       CASE WHEN GUID IS NULL THEN NULL ELSE first_ord END AS first_ord
FROM firsts
WHERE GUID IS NULL OR src_ord > first_ord
