"""Text and table writers."""

__all__ = [
]
