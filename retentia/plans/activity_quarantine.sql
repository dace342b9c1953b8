-- activity_quarantine
SELECT * FROM activity_quarantine
