"""Ratings, probabilities and models fitted on warehouse data."""
