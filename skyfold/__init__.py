"""skyfold: airline operations analytics on Spark.

The package turns six raw airline tables (airports, airplanes, routes, flights,
passengers and tickets) into cleaned tables, enriched features, an audited
flight-level master table, published traffic, fleet and revenue aggregates, and
the filtered KPI and top-N answers a dashboard needs.  Every operator is a
DataFrame transformation, so the same code runs on a laptop and on a cluster.
"""

from skyfold.rules import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules"]
