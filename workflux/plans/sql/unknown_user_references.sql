-- Applicant and assignee ids of the current landing that the site user list does not hold.
WITH current_run AS (
    SELECT max(run_id) AS run_id FROM refresh_runs WHERE feed = 'tickets' AND status = 'success'
), landing AS (
    SELECT row_number() OVER (ORDER BY page_no, page_pos, item_ord) AS src_ord, *
    FROM ticket_items WHERE run_id = (SELECT run_id FROM current_run)
), known AS (
    SELECT DISTINCT Id FROM site_users WHERE Id IS NOT NULL
), assignees AS (
    SELECT src_ord, unnest(responsibleId.results) AS user_id,
           unnest(range(1, len(responsibleId.results) + 1)) AS pos
    FROM landing
)
SELECT src_ord, 'applicant' AS role, CAST(0 AS INTEGER) AS pos, applicantId AS user_id
FROM landing WHERE applicantId IS NOT NULL AND applicantId NOT IN (SELECT Id FROM known)
UNION ALL
SELECT src_ord, 'responsible' AS role, CAST(pos AS INTEGER) AS pos, user_id
FROM assignees WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT Id FROM known)
