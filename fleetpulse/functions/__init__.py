"""Column expressions shared by the operators: zone-free wall-clock time,
finiteness checks, exact decimal sums and report number formatting."""
