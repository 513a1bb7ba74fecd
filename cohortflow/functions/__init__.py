"""Column expressions shared by the operators. All of them compile to built-in Spark functions."""
