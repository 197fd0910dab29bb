SELECT _id, id
FROM refined_notices
WHERE id IN (SELECT pncp_id FROM notice_requests WHERE pncp_id IS NOT NULL)
