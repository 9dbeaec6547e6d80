"""Predictive models for buyers and listings, trained on the source tables."""
