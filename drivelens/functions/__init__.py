"""Column expressions shared by the operators: time, search and CSV fields."""
