"""Features, forecasts and recommendations for planned films."""
