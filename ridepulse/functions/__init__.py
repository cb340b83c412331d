"""Column expressions: payload decoding, value rules, time arithmetic."""
