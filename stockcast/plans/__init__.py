"""Runnable jobs: read the raw tables from a data folder and compose the operators."""
