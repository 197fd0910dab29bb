SELECT * FROM notice_store
