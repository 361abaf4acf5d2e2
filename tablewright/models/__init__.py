"""Features, estimators and metrics. Training runs on Spark and produces small models that can be saved."""
