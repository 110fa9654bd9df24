"""Column expressions shared by the jobs: UTC time arithmetic, half-open
intervals, money rounding, text checks and signatures."""
