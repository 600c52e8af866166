"""Data quality: checks that return failing rows, raw layer audits, and the test suite."""
