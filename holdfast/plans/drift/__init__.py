"""Drift detection between the feature table and the model's scoring inputs."""
