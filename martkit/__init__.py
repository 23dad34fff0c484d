"""martkit: raw operational tables to checked, analytics-ready marts on Spark."""
