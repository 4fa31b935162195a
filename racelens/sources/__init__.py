"""Readers, cleaners and writers of race tables."""
