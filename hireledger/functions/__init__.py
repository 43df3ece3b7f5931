"""Column expressions for parsing date strings, CSV lines and JSON values. All run inside the JVM."""
