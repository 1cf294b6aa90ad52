"""Models that impute missing catalogue values or flag anomalous records for review."""
