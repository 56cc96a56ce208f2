"""Column expressions that use only built-in Spark functions, so rows stay in the JVM."""
