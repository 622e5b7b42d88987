"""Predictive models trained on the sales history."""
