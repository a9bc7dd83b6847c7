"""Streaming query execution, monitoring, sinks and stateful operators."""
