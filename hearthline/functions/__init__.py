"""Column expressions for text, numbers and months. All are built-ins and stay in the JVM."""
