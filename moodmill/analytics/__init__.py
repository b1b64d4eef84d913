"""Sentiment analytics as DataFrame transformations. Inputs are read from the store or scored on the fly."""
