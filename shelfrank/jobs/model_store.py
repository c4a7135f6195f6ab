"""Save and load factor models."""

from dataclasses import asdict, fields

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shelfrank import tables
from shelfrank.config import ModelParams
from shelfrank.operators.fitting import FACTOR_KINDS
from shelfrank.operators.model import FactorModel, filter_valid_vectors
from shelfrank.sources.store import Store


def publish_model(
    model: FactorModel,
    params: ModelParams,
    store: Store,
    n_messages: int = 0,
    last_message_id: int | None = None,
) -> FactorModel:
    """Save a fitted model as the next version of ``factor_model``, with its hyperparameters and stream position."""
    metadata = {
        **asdict(params),
        "n_messages": n_messages,
        "last_message_id": last_message_id,
    }
    model_df = _to_model_rows("user", model.users, metadata).union(
        _to_model_rows("product", model.products, metadata)
    )
    return _model_from_rows(
        store.table(tables.FACTOR_MODEL).overwrite(model_df), params.rank
    )


def load_model_params(store: Store) -> ModelParams:
    """Return the hyperparameters of the latest fitted model, or the defaults if there is none."""
    metadata = _load_model_metadata(store)
    return ModelParams(
        **{field.name: metadata[field.name] for field in fields(ModelParams)}
    )


def load_model(store: Store) -> FactorModel:
    """Load the latest fitted model, falling back to the ``user_factors`` and ``product_factors`` tables."""
    if not store.has(tables.FACTOR_MODEL):
        return FactorModel.of(
            store.read(tables.USER_FACTORS), store.read(tables.PRODUCT_FACTORS)
        )
    return _model_from_rows(
        store.read(tables.FACTOR_MODEL), load_model_params(store).rank
    )


def load_product_vectors(store: Store) -> DataFrame:
    """Load only the product vectors of the model that ``load_model`` reads, for jobs that need no user vectors."""
    if not store.has(tables.FACTOR_MODEL):
        return filter_valid_vectors(store.read(tables.PRODUCT_FACTORS))
    return load_model(store).products


def upsert_user_vectors(vectors_df: DataFrame, store: Store) -> None:
    """Upsert user vectors into the model that ``load_model`` reads."""
    if store.has(tables.FACTOR_MODEL):
        store.own_copy(tables.FACTOR_MODEL).upsert(
            _to_model_rows("user", vectors_df, _load_model_metadata(store))
        )
    else:
        store.own_copy(tables.USER_FACTORS).upsert(vectors_df)


def _load_model_metadata(store: Store) -> dict[str, float | None]:
    """Return the training metadata stored on every row of the fitted model, or the defaults if there is none."""
    defaults = {**asdict(ModelParams()), "n_messages": 0, "last_message_id": None}
    row = (
        store.read(tables.FACTOR_MODEL).select(*defaults).first()
        if store.has(tables.FACTOR_MODEL)
        else None
    )
    return row.asDict() if row else defaults


def _to_model_rows(
    kind: str, vectors_df: DataFrame, metadata: dict[str, float | None]
) -> DataFrame:
    schema = tables.FACTOR_MODEL.schema
    metadata_cols = (
        lit(value).cast(schema[name].dataType).alias(name)
        for name, value in metadata.items()
    )
    owner_id = col(f"{kind}_id").alias("owner_id")
    return vectors_df.select(
        lit(kind).alias("kind"), owner_id, "n_ratings", "features", *metadata_cols
    )


def _model_from_rows(model_df: DataFrame, rank: int) -> FactorModel:
    users_df, products_df = (
        model_df.filter(col("kind") == kind).select(
            col("owner_id").alias(f"{kind}_id"), "n_ratings", "features"
        )
        for kind in FACTOR_KINDS
    )
    return FactorModel.of(users_df, products_df, rank)
