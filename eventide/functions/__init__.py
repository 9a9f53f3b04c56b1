"""Column expressions shared by operators: parsing, decoding and tokenizing."""
