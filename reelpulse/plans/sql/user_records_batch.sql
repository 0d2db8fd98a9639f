SELECT * EXCLUDE (latestVip) FROM user_batch
