"""starhouse: a road-traffic star-schema warehouse built on Spark.

The package turns raw hourly vehicle counts, a free-text weather log and the
region and authority lists into a star schema (six dimensions and one fact
table), and answers comparative questions over it, such as how bad weather
shifts the vehicle mix and how cycling changed by region against a base year.

Layout:

- ``functions``: column expressions (stable ids, time parsing, text pieces).
- ``sources``: readers and writers (raw tables, CSV shards, warehouse tables).
- ``operators``: general DataFrame operators (interval join, neighbour bounds,
  unpivot, pivot, ratio of ratios, change from a base period).
- ``plans``: the warehouse jobs and the analyses built from the operators.
- ``streaming``: Structured Streaming versions of the incremental jobs.
- ``jobs``: one entry point per job, taking a session and a raw-data folder.
"""

__version__ = "0.1.0"
