"""Training, persistence and inference for star rating models."""
