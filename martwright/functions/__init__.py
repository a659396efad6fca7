"""Column expressions that clean and parse values using only built-in Spark functions. Invalid input yields null."""
