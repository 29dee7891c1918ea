"""Feature engineering steps that build the feature matrix from daily reports and master data."""
