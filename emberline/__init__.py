"""Emberline: metered usage pricing and prepaid contract burn-down tracking on Spark."""

from emberline.terms import Contract, InvalidTerms

__all__ = ["Contract", "InvalidTerms"]
