"""Per-product demand forecasting: baselines, Holt-Winters, ARIMA, boosted trees and model selection."""
