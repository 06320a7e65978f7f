"""Column expressions. Each takes column names and is evaluated inside the JVM."""
