"""Readers for landed answers."""

from tubelens.sources.landing import Landing, read_landing, union_landings

__all__ = ["Landing", "read_landing", "union_landings"]
