"""knotwork: analyses of company registries held as property graphs, on Spark.

A graph is two DataFrames, ``nodes`` and ``edges``. The library answers who is connected to
whom, how far apart two names are, which nodes and countries dominate, and how long
companies stayed active, with every step expressed as Spark DataFrame work.
"""

from knotwork.graph import Graph
from knotwork.session import local_session, shared_dir

__all__ = ["Graph", "local_session", "shared_dir"]
