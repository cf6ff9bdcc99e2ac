"""Iterative algorithms that estimate latent ability from race results."""
