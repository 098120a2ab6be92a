"""Train, tune and compare linear classifiers on cached neural network features."""
