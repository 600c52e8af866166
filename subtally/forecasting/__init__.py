"""Forecasts and ML models: tier mix, churn and payment failure risk, lifetime value, segmentation and trends."""
