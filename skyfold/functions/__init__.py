"""Column expressions: the scalar building blocks of the operators."""
