"""stashflow: marketplace price analytics on Spark.

Listings of an online game's item market arrive as market pages or topic
messages. The package flattens them, drops repeated sightings, turns free-text
asking notes into prices in one currency, keeps sliding-window supply and price
statistics, maintains tables of current listings and prices, and alerts
subscribers whose name patterns match listings priced well below their recent
mean. Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so Catalyst plans and optimises the whole job.
"""

from stashflow.config import MarketRules, DEFAULT_RULES

__all__ = ["MarketRules", "DEFAULT_RULES"]
