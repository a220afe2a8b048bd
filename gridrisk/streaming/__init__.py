"""Incremental jobs on Structured Streaming: snapshot refresh and ambulance counts."""
