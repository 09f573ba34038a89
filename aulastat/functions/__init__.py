"""Column expressions. All use built-in Spark functions and run inside the JVM."""

from aulastat.functions.filters import CategoryFilter, In, Like, parse_filters

__all__ = ["CategoryFilter", "In", "Like", "parse_filters"]
