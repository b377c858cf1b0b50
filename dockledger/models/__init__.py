"""Models fitted to station history: forecasts, usage patterns and demand estimates."""
