"""Train, tune, save and apply MLlib models on the feature matrix."""
