"""Column expressions shared by the operators (text, time, wind and geometry)."""
