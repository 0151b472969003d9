"""Table maintenance: compaction and detection of unused files."""

from collections import Counter
from datetime import datetime

from martwright.model.table import Table
from martwright.sources.table_files import PATCHES_FOLDER
from martwright.sources.warehouse import Warehouse

SMALL_FOLDER_BYTES = 128 * 2**20


def compact(
    warehouse: Warehouse,
    table: Table,
    load_time: datetime,
    threshold_bytes: int = SMALL_FOLDER_BYTES,
) -> None:
    """Compact the small folders created by frequent loads, without changing rows or keys."""
    snapshot = warehouse.snapshot()
    folders = snapshot.state(table).folders
    small_folders = {
        folder for folder in folders if warehouse.root.size(folder) < threshold_bytes
    }
    # Partitioned tables use the layout <table>/<batch>/<partition>. A partition with only one
    # small folder does not benefit from compaction.
    partition_by_folder = {
        folder: folder.split("/")[-1] if table.folder_column else ""
        for folder in small_folders
    }
    folder_counts = Counter(partition_by_folder.values())
    if mergeable := {
        folder
        for folder in small_folders
        if folder_counts[partition_by_folder[folder]] > 1
    }:
        draft = snapshot.draft_rewrite(table, mergeable)
        warehouse.commit(f"{table.name}_compact", [draft], load_time)


def find_unused_paths(warehouse: Warehouse, table: Table) -> list[str]:
    """List a table's superseded or uncommitted files and folders, and its applied patches.

    The library never deletes these paths, since a reader or a running load may still need them.
    They are safe to remove once all operations that started before this call have finished.
    """
    root = warehouse.root
    state = warehouse.state(table)
    batch_folders = root.subfolders(table.name)
    leaf_folders = [
        leaf for batch in batch_folders for leaf in root.subfolders(batch) or [batch]
    ]
    unused = sorted(set(leaf_folders) - set(state.folders))
    unused += [
        folder + file
        for folder in state.folders
        for file in state.replaced.get(folder, ())
    ]
    return list(
        map(root.path, unused + root.subfolders(f"{PATCHES_FOLDER}/{table.name}"))
    )
