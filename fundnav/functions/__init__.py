"""Column expressions that use only built-in Spark functions, so rows never leave the JVM."""
