"""Distributed learners, cross-validation and model evaluation."""
