"""The fraud model: features, training, storage, scoring and evaluation."""
