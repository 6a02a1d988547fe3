"""Live mode: the same operators driven tick by tick from Structured Streaming."""
