"""Plans: the scoring job, request audit and replay, and entry points over a folder of tables."""

__all__ = [
]
