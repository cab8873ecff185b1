"""Column expressions for parsing, classifying and aggregating ledger line fields."""
