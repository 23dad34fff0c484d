"""Column expressions built from Spark built-in functions: statuses, money,
dates, JSON fields and landed-line parsing."""
