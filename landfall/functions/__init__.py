"""Column expressions shared by the operators: path parsing, file ids and type mapping."""
