"""Column expressions that use only Spark's built-in functions, so that they benefit from code generation."""
