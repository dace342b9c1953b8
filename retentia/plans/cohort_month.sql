-- cohort_month
SELECT * FROM cohort_month
