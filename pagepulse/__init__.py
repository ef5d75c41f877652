"""pagepulse: Spark jobs for page-creation event analytics.

The library turns a raw server-sent event feed of page creations into a
message log of typed records, keeps three keyed page tables up to date, and
answers hourly reports, top-author rankings, lookups and audits over them.
Everything is expressed with DataFrames and Structured Streaming so that it
runs unchanged from a laptop to a large cluster.
"""

__all__ = ["session", "schema"]
