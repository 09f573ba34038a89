"""Adoption reporting and analytics for a school-book publisher's CRM, on Apache Spark."""

__version__ = "0.1.0"
