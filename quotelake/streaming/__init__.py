"""Structured Streaming jobs: continuous history loading, dashboard refresh, landing and live KPIs."""
