"""Keeping the stored tables current while landed pages arrive as a stream."""

from flowmetrics.streaming.pages import PageStreamLoader

__all__ = ["PageStreamLoader"]
