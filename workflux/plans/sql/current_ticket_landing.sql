-- The newest successful ticket landing, numbered 1.. in page order, with its 14 source fields.
WITH current_run AS (
    SELECT max(run_id) AS run_id FROM refresh_runs WHERE feed = 'tickets' AND status = 'success'
), landing AS (
    SELECT row_number() OVER (ORDER BY page_no, page_pos, item_ord) AS src_ord, *
    FROM ticket_items WHERE run_id = (SELECT run_id FROM current_run)
)
SELECT src_ord, PO_ESP, discipline, comment, Title, GUID, Priority, Created, responsibleId, closing_date,
       short_description, Type_request, Status, applicantId, detailed_description
FROM landing
