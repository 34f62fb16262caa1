"""Cancellation, surge, demand and churn models, and the plans derived from them.

Each predictive model is trained on rides before a cutoff date and evaluated on the rest. It is
published under `models/` in the warehouse, with its scores and its metrics against a simple baseline.
"""
