"""Feature engineering, linear and random forest models of home value, and model evaluation."""
