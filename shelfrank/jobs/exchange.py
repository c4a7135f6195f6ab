"""Export tables to the shop's document database, and import collections from a database."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from shelfrank.jobs.in_force import follow_load
from shelfrank.plans.parallel import side_by_side
from shelfrank.sources.documents import COLLECTIONS, Collection, Connector
from shelfrank.sources.store import Store

_REPORT_SCHEMA = "collection string, n_documents bigint"


def export_documents(
    store: Store,
    target: Connector,
    collections: Sequence[Collection] = COLLECTIONS,
    replace: bool = False,
) -> DataFrame:
    """Export each collection whose table exists, and return the document count per collection.

    Fails if a collection already exists, unless ``replace`` is set. That option is for databases only: files are
    never overwritten, so each file export needs a new path.
    """
    if replace and any(key.lower() == "path" for key in target.options):
        raise ValueError("exported files are never replaced: export to a new path")

    def export_collection(collection: Collection) -> tuple[str, int]:
        observation = Observation()
        documents_df = collection.to_documents(
            store.in_force(collection.table)
        ).observe(observation, count("*").alias("rows"))
        target.write(
            collection, documents_df, "overwrite" if replace else "errorifexists"
        )
        return collection.name, observation.get["rows"]

    exports = (
        partial(export_collection, collection)
        for collection in collections
        if store.has(collection.table)
    )
    return store.spark.createDataFrame(
        side_by_side(store.spark, *exports), _REPORT_SCHEMA
    )


def import_documents(
    source: Connector, store: Store, collections: Sequence[Collection]
) -> DataFrame:
    """Overwrite each collection's table with its documents, and return the document count per collection."""

    def import_collection(collection: Collection) -> tuple[str, int]:
        stored_df = store.table(collection.table).overwrite(
            collection.to_rows(source.read(store.spark, collection))
        )
        follow_load(store, collection.table)
        return collection.name, stored_df.count()

    imports = (partial(import_collection, collection) for collection in collections)
    return store.spark.createDataFrame(
        side_by_side(store.spark, *imports), _REPORT_SCHEMA
    )
