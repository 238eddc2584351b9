"""Model training jobs. Each job takes a folder in which it saves its model artifacts."""
