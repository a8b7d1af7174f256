"""Streaming and incremental maintenance of order lines, weekly sales and rotation classes."""
