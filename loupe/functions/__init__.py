"""Column expressions: text tokenizers, parsers and geometry, all JVM-side."""
