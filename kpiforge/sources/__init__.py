"""Readers, writers and the synthetic data generator."""
