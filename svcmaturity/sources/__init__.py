"""Sources: the landing tables and landing folders of CSV files."""

from .csv_landing import list_landing, read_delivery, read_landing_rows, stream_landing
from .tables import read_deliveries, read_feed_rows, table_path

__all__ = ["list_landing", "read_deliveries", "read_delivery", "read_feed_rows", "read_landing_rows", "stream_landing", "table_path"]
