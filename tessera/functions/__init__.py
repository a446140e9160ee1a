"""Column expressions shared by the operators: text, vectors and validity predicates."""
