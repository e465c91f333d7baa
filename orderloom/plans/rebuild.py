"""Rebuild tables from the source files or from bronze."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql.functions import col

from orderloom.plans import readmission
from orderloom.plans.flows import Flows, format_rules
from orderloom.plans.layouts import BRONZE
from orderloom.plans.warehouse import READMITTED, Warehouse
from orderloom.session import library_defaults
from orderloom.sources import storage

log = logging.getLogger(__name__)


def rebuild(
    warehouse: Warehouse, folders: Sequence[str], populate: Callable[[], object]
) -> None:
    """Archive the given folders, including checkpoints, and call ``populate`` to rebuild them.

    On failure, the archived folders are restored. Manual readmissions are replayed for orders
    that are still quarantined after the rebuild.
    """
    spark = warehouse.spark
    archive_path = storage.new_archive_path(warehouse.folder)

    def list_existing_folders() -> list[str]:
        return [name for name in folders if storage.exists(spark, warehouse.path(name))]

    old_folders = list_existing_folders()
    storage.move_all(spark, warehouse.folder, archive_path, old_folders)
    try:
        populate()
        if READMITTED in old_folders and readmission.replay_readmissions(
            storage.join(archive_path, READMITTED), warehouse
        ):
            populate()
    except BaseException:
        storage.delete_or_archive(spark, warehouse.folder, list_existing_folders())
        storage.move_all(spark, archive_path, warehouse.folder, old_folders)
        raise
    if [
        name
        for name in old_folders
        if not storage.discard(spark, storage.join(archive_path, name))
    ]:
        log.info("%s is no longer read and can be deleted", archive_path)


def reprocess(warehouse: Warehouse) -> Warehouse:
    """Reprocess the tables downstream of bronze to match a fresh build with the layout's rules.

    Bronze is not modified. If the quality log shows that all rows so far were validated with the
    same rules, the tables are updated incrementally instead of being rebuilt.
    """
    quality_log = warehouse.quality_log()
    flows = Flows(warehouse)
    has_different_rules = col("rules") != format_rules(warehouse.layout)
    with library_defaults(warehouse.spark):
        if (
            quality_log.batches_written()
            and quality_log.read().filter(has_different_rules).isEmpty()
        ):
            flows.catch_up()
        else:
            downstream_folders = [name for name in warehouse.folders if name != BRONZE]
            rebuild(warehouse, downstream_folders, flows.catch_up)
    return warehouse
