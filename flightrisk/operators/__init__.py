"""DataFrame -> DataFrame operators for cleaning, features, profiling,
evaluation, claim value and models."""
