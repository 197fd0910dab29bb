SELECT _id, numeroControlePNCP
FROM notice_store
WHERE numeroControlePNCP IN (SELECT pncp_id FROM notice_requests WHERE pncp_id IS NOT NULL)
