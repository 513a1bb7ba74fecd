"""Fitted models and optimisers. All randomness is seeded or hash-based, so results are reproducible."""
