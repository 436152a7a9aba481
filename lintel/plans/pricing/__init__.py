"""Price model: training data, encodings and features, training and tuning, release and scoring."""
