"""Column expressions for text, group lists, flags and timestamps. All of them run in the JVM."""
