"""riskline package."""
