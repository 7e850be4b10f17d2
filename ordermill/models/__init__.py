"""Predictions, recommendations, segments and causal estimates.

Predictive models are trained only on data before their ``cutoff`` and evaluated on the rest.
"""
