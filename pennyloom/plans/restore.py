"""Restore files stored as snapshot table rows into a warehouse. Each source is restored only once."""

from __future__ import annotations

from pennyloom.plans.loading import RESPONSES
from pennyloom.sources.csv_archive import unpack_archive
from pennyloom.sources.dataset import Dataset
from pennyloom.sources.landing import land
from pennyloom.sources.warehouse import Warehouse

_RUN_ID = "restore"


def restore_responses(warehouse: Warehouse, snapshot: Dataset) -> None:
    """Write the snapshot's API responses to the landing zone as compressed JSON files."""
    landing_dir = warehouse.landing(RESPONSES)
    warehouse.once(
        _RUN_ID,
        RESPONSES,
        lambda: land(snapshot.table(RESPONSES), landing_dir, compressed=True),
    )


def restore_archive(warehouse: Warehouse, snapshot: Dataset) -> None:
    """Write the snapshot's CSV files to their daily partition directories."""
    warehouse.once(
        _RUN_ID,
        "export_files",
        lambda: unpack_archive(snapshot.table("export_files"), warehouse.exports),
    )
