"""Column expressions: null markers, trip keys, durations, calendar weeks, exact money."""
