"""Where input rows come from: folders of Parquet tables, and a chain node read in windows."""

from vaultline.sources.tables import TableFolder

__all__ = ["TableFolder"]
