"""Column expressions: dates and labels, numeric helpers, hashing, tiers, payloads."""
