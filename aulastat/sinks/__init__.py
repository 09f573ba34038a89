"""Sinks for published tables and for intermediate results in the cluster's shared directory."""

from aulastat.sinks.scratch import Output, materialize, output_folder, scratch_scope
from aulastat.sinks.tables import Table

__all__ = ["Output", "Table", "materialize", "output_folder", "scratch_scope"]
