"""Star schema models: staging (cleaning), intermediate (business rules) and marts (published tables)."""
