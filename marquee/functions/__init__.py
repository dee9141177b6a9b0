"""Column expressions: typed parsing, text normalisation, keys and labels."""
