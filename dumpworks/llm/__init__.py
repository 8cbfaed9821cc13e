"""Operators that clean, measure and select documents for language-model training."""
