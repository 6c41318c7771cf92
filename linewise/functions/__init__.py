"""Column expressions for timetable values. They run in the JVM and return null for invalid input."""
