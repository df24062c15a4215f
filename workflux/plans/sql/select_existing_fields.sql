-- Every landed row with the 14 requested ticket fields, in request order.
SELECT item_ord, PO_ESP, discipline, comment, Title, GUID, Priority, Created, responsibleId, closing_date,
       short_description, Type_request, Status, applicantId, detailed_description
FROM ticket_items
