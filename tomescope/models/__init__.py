"""Fitted models: the fair-price regressors and the text risk classifiers."""
