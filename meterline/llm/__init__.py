"""Operators that clean, deduplicate and tokenise text collections for model training."""
