"""Building blocks for preparing language-model training data with Spark."""
