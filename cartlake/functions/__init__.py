"""Column expressions for parsing, normalising and masking scalar values. All run natively in the JVM."""
