"""Column expressions shared by the operators: parsing, grades and time."""
