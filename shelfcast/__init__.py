"""Sales forecasting and whole-box shipment planning for a grocery chain, built on Spark.

A *series* is one product in one store: a (branch_id, product_id) pair.
"""

from shelfcast.arguments import BadArgument, Period, Scope
from shelfcast.sources.database import Database

__all__ = ["BadArgument", "Database", "Period", "Scope"]
