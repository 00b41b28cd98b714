"""Scalar column expressions shared by the operators."""

from sieveline.functions.ratios import safe_divide, zero_safe_rate

__all__ = ["safe_divide", "zero_safe_rate"]
