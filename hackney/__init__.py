"""hackney: a Spark-native batch and streaming analytics engine for taxi trip records.

Monthly trip files are checked against a schema contract, landed in a raw zone, cleaned and
enriched into a staged zone, and turned into daily summaries, training tables and linear fare
models. Everything runs as Spark DataFrame plans; see ``hackney.plans`` for the jobs and
queries, ``hackney.operators`` for the reusable steps and ``hackney.streaming`` for the meter
message stream.
"""

__version__ = "0.1.0"
