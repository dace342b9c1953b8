-- stg_activity
SELECT * FROM stg_activity
