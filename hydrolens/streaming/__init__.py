"""Structured Streaming loader for reading deliveries."""

from hydrolens.streaming.incremental import start_incremental

__all__ = ["start_incremental"]
