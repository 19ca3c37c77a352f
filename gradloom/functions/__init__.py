"""Column functions. Each takes column names or SQL expressions and is evaluated inside the JVM."""
