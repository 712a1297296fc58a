"""Models that impute missing values. Each is saved to a location that holds everything needed to score new records."""
