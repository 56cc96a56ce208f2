"""Models that impute missing values or flag anomalies in fetched data."""
