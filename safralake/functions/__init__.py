"""Column expressions. All of them run inside the JVM and are safe under ANSI mode."""
