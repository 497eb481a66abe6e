"""Feature encodings for the severity models: string indexes, one-hot codes and vectors."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.operators.ordering import POSITION, with_global_position


def string_index_table(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column and non-null value: index 0 for the most frequent value, then by count
    descending and value ascending (the order ``StringIndexer`` uses), with the count n.

    Values are counted map-side, and the counted values are numbered over many tasks, so a column's
    vocabulary may have any size.
    """
    longer = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], cols, "column_name", "value").where(F.col("value").isNotNull())
    counts = longer.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    ranked = with_global_position(counts, ["column_name", F.desc("n"), "value"])
    # One row per column: where its values begin.
    first = F.broadcast(ranked.groupBy("column_name").agg(F.min(POSITION).alias("_first")))
    return ranked.join(first, "column_name").select("column_name", "value", (F.col(POSITION) - F.col("_first")).cast("int").alias("index"), "n")


def one_hot_table(index_table: DataFrame) -> DataFrame:
    """Width k - 1 per column; index i < k - 1 sets position i, the last index sets none."""
    last = F.broadcast(index_table.groupBy("column_name").agg(F.max("index").alias("_last")))  # one row per column
    return index_table.join(last, "column_name").select(
        "column_name", "value", "index", F.col("_last").alias("width"),
        F.when(F.col("index") < F.col("_last"), F.col("index")).alias("position"),
    )


def typed_columns(schema: T.StructType, exclude: set[str]) -> tuple[list[str], list[str], list[str]]:
    """Split columns by type: strings, booleans and numerics (dates and excluded names skipped)."""
    strings, flags, numerics = [], [], []
    for f in schema.fields:
        if f.name in exclude:
            continue
        if isinstance(f.dataType, T.StringType):
            strings.append(f.name)
        elif isinstance(f.dataType, T.BooleanType):
            flags.append(f.name)
        elif isinstance(f.dataType, T.NumericType):
            numerics.append(f.name)
    return strings, flags, numerics


def typed_feature_stages(schema: T.StructType, exclude: set[str], output: str = "features") -> list:
    """Indexer, one-hot encoder and assembler that build features from column types:
    one-hot strings, then flags, then numerics.  Values unseen when fitting encode as zeros."""
    strings, flags, numerics = typed_columns(schema, exclude)
    stages = []
    encoded = []
    if strings:
        idx = [f"{c}_index" for c in strings]
        stages.append(StringIndexer(inputCols=strings, outputCols=idx, handleInvalid="keep"))
        encoded = [f"{c}_onehot" for c in idx]
        stages.append(OneHotEncoder(inputCols=idx, outputCols=encoded))
    stages.append(VectorAssembler(inputCols=encoded + flags + numerics, outputCol=output))
    return stages


def vector_assembler(cols: list[str], output: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(cols), outputCol=output)


def feature_names(df: DataFrame, col: str = "features") -> list[str]:
    """Slot names of an assembled vector column, from its ML attribute metadata."""
    meta = df.schema[col].metadata.get("ml_attr", {})
    names: dict[int, str] = {}
    for group in meta.get("attrs", {}).values():
        for a in group:
            names[a["idx"]] = a.get("name", str(a["idx"]))
    return [names.get(i, str(i)) for i in range(meta.get("num_attrs", len(names)))]


def stored_slots(vector: str) -> Column:
    """The (position, value) pairs that a vector column stores: a sparse vector is not expanded."""
    stored = F.unwrap_udt(F.col(vector))
    slot = lambda position, value: F.struct(position.cast("int").alias("position"), value.alias("value"))
    dense = F.transform(stored["values"], lambda v, i: slot(i, v))
    return F.when(stored["indices"].isNull(), dense).otherwise(F.zip_with(stored["indices"], stored["values"], slot))


def typed_pipeline(schema: T.StructType, exclude: set[str], estimator=None) -> Pipeline:
    stages = typed_feature_stages(schema, exclude)
    return Pipeline(stages=stages + ([estimator] if estimator is not None else []))
