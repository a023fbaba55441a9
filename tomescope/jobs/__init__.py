"""Batch jobs that apply operators and models and publish the results to a warehouse."""
