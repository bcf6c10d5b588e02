"""Readers and writers: the stored star, landed export lines, CSV hand-offs and saved models."""
