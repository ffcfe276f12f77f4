"""touchline: football match-event analytics on Apache Spark.

Decodes event feeds, archives them, computes team, match and five-minute
window statistics, trains and applies random-forest models, raises alerts
and exports results - the same DataFrame code for tables and for streams.
"""

__version__ = "0.1.0"
