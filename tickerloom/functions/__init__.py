"""Column expressions: rounding, time handling, text parsing and signal labels."""
