"""Skew-resistant DataFrame operators that keep partitions balanced when there are hot keys."""
