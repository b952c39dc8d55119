"""Column expressions for timestamps, numbers, units and text. All run inside the JVM."""
