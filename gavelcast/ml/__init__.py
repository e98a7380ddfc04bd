"""Machine learning on Spark ML: feature encoding, data splits, forests, hyperparameter tuning and model persistence."""
