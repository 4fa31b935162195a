"""Reusable table operators: sequences, quantiles, histograms and rankings."""
