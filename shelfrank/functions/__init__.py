"""Column expressions for field parsing, month labels, numbers and vectors. All are evaluated in the JVM."""
