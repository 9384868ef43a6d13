"""Iterative algorithms and ML models over the warehouse's speakers, names and speech text."""
