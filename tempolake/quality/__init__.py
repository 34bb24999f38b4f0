"""Data quality: rules, referential integrity, audits and profiles."""
