SELECT * FROM content_daily
