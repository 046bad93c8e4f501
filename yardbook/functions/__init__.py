"""Column expressions for parsing untrusted text and computing shared report aggregates."""
