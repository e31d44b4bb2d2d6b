"""starhouse: a music-streaming star-schema warehouse built on Spark.

Raw app-activity logs and song metadata are staged into typed tables, turned into a
star schema (users, songs, artists, time dimensions and a songplays fact), checked
by reconciliation and key audits, and analysed with reporting, streaming and
learning jobs.  Everything is expressed as DataFrame / Spark SQL plans.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
