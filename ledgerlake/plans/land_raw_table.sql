-- The landed raw table read back: every raw row unchanged.
SELECT * FROM retail_raw
