"""Column expressions for batch and streaming DataFrames. All run natively in the JVM, without Python UDFs."""
