"""Structured Streaming jobs: KPIs and retail answers kept current as files arrive."""
