"""Column expressions shared by the operators: log grammar, tokenizers, IPv4."""
