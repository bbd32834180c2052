"""Writers of the export files."""

__all__ = []
