"""Column expressions shared by the jobs: dates, money, text, CSV fields and names."""
