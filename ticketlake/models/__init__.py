"""Demand and user models. Predictive models are trained on data before a cutoff and evaluated on data after it."""
