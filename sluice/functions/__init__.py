"""Column expressions: token parsing, text rendering and cyclic encodings."""
