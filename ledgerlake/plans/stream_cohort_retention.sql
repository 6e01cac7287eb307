-- Cohort retention after streaming every raw line.
SELECT * FROM ({cohort_retention})
