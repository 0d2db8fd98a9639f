SELECT * FROM user_store WHERE id IN (SELECT id FROM user_batch)
