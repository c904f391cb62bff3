"""Column expressions shared by loads, checks and reports, using only Spark built-ins (no UDFs)."""
