"""Table maintenance: compact small files and find orphaned data folders."""

from collections import Counter

from quayline.sources.folders import Folder
from quayline.sources.tables import Table

_MAX_FOLDERS_PER_PARTITION = 16


def compact(table: Table) -> None:
    """Compact the table into a few large files without changing its data."""
    table = table.pinned()
    df = table.read() if table.partition_by else table.read().hint("rebalance")
    table.replace(df, unique_by=table.unique_by)


def compact_fragmented_partitions(
    table: Table, most_folders: int = _MAX_FOLDERS_PER_PARTITION
) -> None:
    """Compact only the partitions that appends have spread over more than ``most_folders`` folders."""
    table = table.pinned()
    fragmented = [
        partition
        for partition, count in Counter(table.folders.values()).items()
        if count > most_folders
    ]
    if fragmented and table.is_partitioned():
        table.replace(
            table.read(fragmented), partitions=fragmented, unique_by=table.unique_by
        )


def unused_folders(table: Table) -> list[str]:
    """Return data folders the table no longer references. Call only when no load is running."""
    root = Folder(table.spark, table.path)
    active_folders = table.folders
    active_loads = {
        path.rpartition("/")[0] if partition else path
        for path, partition in active_folders.items()
    }
    unused_loads = [path for path in root.find("_load=*") if path not in active_loads]
    partition_paths = [
        path
        for path in root.find("_load=*/*=*")
        if path.rpartition("/")[0] in active_loads
    ]
    return unused_loads + [
        path for path in partition_paths if path not in active_folders
    ]
