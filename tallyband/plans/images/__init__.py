"""Image classification: file ingestion, feature extraction, model training and prediction."""
