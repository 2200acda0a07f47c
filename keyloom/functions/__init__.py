"""Column expressions shared by the operators: parsing, counting, rendering."""
