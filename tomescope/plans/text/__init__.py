"""Text features and classifiers for detecting unofficial listings."""
