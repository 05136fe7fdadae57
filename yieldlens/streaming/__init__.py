"""Structured Streaming versions of ingest, the daily rollup, live status and the
sign-in limiter.  Each equals its batch counterpart on data that arrives in time and
survives a stop and restart from its checkpoint."""
