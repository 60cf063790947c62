"""Machine learning models trained on historical fleet data."""
