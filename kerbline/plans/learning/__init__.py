"""Models for traffic forecasting, classification and imputation."""
