"""Business metrics on top of the models: revenue, retention, lifecycle, customers, billing and payments."""
