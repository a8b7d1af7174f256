"""Lazy DataFrame operators: cleaning, sales, rotation, stock, ranking, panel, forecasting."""
