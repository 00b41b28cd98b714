"""Structured Streaming jobs: facts and users kept current, basket rollup, quarantine, landing monitor."""
from sieveline.streaming.jobs import (basket_rollup_stream, landing_monitor_stream,
                                      quarantine_stream)

__all__ = ["basket_rollup_stream", "landing_monitor_stream", "quarantine_stream",
           ]
