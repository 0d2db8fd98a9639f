SELECT * FROM home_daily
