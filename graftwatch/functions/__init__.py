"""Column expressions for the cohort's text formats. All run in the JVM, and none fails on malformed input."""
