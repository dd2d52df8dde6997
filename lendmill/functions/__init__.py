"""Column expressions shared by plans and reports, using only built-in Spark functions."""
