"""Column expressions for cleaning, parsing and de-identification. All run in the JVM."""
