"""Statistical and machine learning models for pollution and weather."""
