"""Column expressions for log fields, dates and text. All of them run in the JVM."""
