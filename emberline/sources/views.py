"""Expose a store's tables to SQL readers as catalog views with stable names.

Updating several views one at a time is not atomic, so the per-table views never change. Each
selects from a shared union view over all tables' live folders, and only that view is updated. The
optimizer prunes the other tables from the query plan.
"""

import hashlib
import logging
import re
from collections.abc import Collection

from emberline.sources import files
from emberline.sources.store import Store

logger = logging.getLogger(__name__)


def publish_views(
    store: Store, tables: Collection[str], prefix: str | None
) -> dict[str, str]:
    """Atomically point the ``<prefix>_<table>`` views at the committed, unpartitioned tables.

    The prefix may be database-qualified. By default it is derived from the store's path.
    """
    spark, prefix = store.spark, prefix or default_prefix(store)
    if not re.fullmatch(r"\w+(\.\w+)*", prefix, re.ASCII):
        raise ValueError(f"{prefix!r} cannot begin the name of a view")
    union_view = f"{prefix}_current"
    views = {table: f"{prefix}_{table}" for table in tables}

    ddl_command = "ALTER" if spark.catalog.tableExists(union_view) else "CREATE"
    union_query = " UNION ALL ".join(
        _build_union_branch(store, table, tables) for table in tables
    )
    spark.sql(f"{ddl_command} VIEW {union_view} AS {union_query}")
    for table, view in views.items():
        if not spark.catalog.tableExists(view):
            query = f"SELECT {table}.* FROM {union_view} WHERE dataset = '{table}'"
            spark.sql(f"CREATE VIEW {view} AS {query}")
    logger.info("Published version %d as %s", store.version, ", ".join(views.values()))
    return views


def default_prefix(store: Store) -> str:
    """Return the folder name plus a path hash that distinguishes folders with the same name."""
    path = files.qualify_path(store.spark, store.path)
    name = re.sub(r"\W", "_", path.rpartition("/")[2], flags=re.ASCII)
    return f"{name}_{hashlib.sha256(path.encode()).hexdigest()[:8]}"


def _build_union_branch(
    store: Store, source_table: str, tables: Collection[str]
) -> str:
    """Build a SELECT of one table's rows as a struct, with a null column for each other table."""
    (path,) = store.table(source_table).paths()
    escaped_path = files.qualify_path(store.spark, path).replace("`", "``")
    columns = ", ".join(
        f"{'struct(*)' if table == source_table else 'NULL'} AS {table}"
        for table in tables
    )
    return (
        f"SELECT '{source_table}' AS dataset, {columns} FROM parquet.`{escaped_path}`"
    )
