"""Model training, tuning and scoring on Spark."""
