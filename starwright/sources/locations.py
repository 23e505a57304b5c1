"""Source and warehouse location configuration for jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

# A folder of stacked extracts, or a mapping of database name to folder or ``catalog:<database>``.
Sources = str | Mapping[str, str]


@dataclass(frozen=True)
class DataLocations:
    """Locations of the source order databases and the existing warehouse."""

    sources: Sources
    warehouse: str


# A plain string is a folder containing both the source extracts and the warehouse.
Location = str | DataLocations


def get_source_locations(location: Location | Sources) -> Sources:
    return location.sources if isinstance(location, DataLocations) else location


def get_warehouse_location(location: Location) -> str:
    return location.warehouse if isinstance(location, DataLocations) else location
