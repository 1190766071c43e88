"""Column functions over forecasts and what-if requests."""
