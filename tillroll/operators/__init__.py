"""Reusable distributed operators: ranking, histograms, cleaning, star building, model evaluation."""
