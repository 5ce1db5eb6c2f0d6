"""haulwise: freight-cost analytics on Spark.

The library audits, repairs and reports on five freight tables (carriers,
routes, shipments, costs, delays). Every operator is a function from
DataFrames (or a :class:`~haulwise.model.Model` bundling the five tables) to a
DataFrame, so the whole flow stays one lazy Spark plan that Catalyst optimises
and the cluster executes.
"""

from haulwise.model import Model, load_model

__all__ = ["Model", "load_model"]
