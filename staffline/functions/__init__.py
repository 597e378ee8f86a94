"""Column expressions shared by the operators: date-time text, labels, CSV fields, JSON values."""
