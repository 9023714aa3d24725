"""Validation and monitoring of model scores for active loans."""
