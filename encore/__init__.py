"""encore: a Spark warehouse job for a music-streaming app.

It loads raw JSON listening events and a song catalogue into typed staging tables,
builds a star schema (one play fact, user, song, artist and time dimensions), checks
data quality, and runs usage reports, sessions, sketches, graph and model jobs over it.
"""

__all__ = ["schemas", "session"]
