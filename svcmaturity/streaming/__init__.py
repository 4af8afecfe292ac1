"""Refresh on arrival: restartable streams over the deliveries listing or over the landing folder itself."""

from .arrival import read_deliveries_stream, refresh_on_arrival
from .landing import refresh_from_landing

__all__ = ["read_deliveries_stream", "refresh_from_landing", "refresh_on_arrival"]
