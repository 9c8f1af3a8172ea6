"""Feature engineering on ``pyspark.ml`` stages.

Vectors stay ``VectorUDT`` inside pipelines; results leave as
``array<double>`` (``vector_to_array``) so they can be stored, compared and
joined like any column. Fitted stages are ordinary Spark ML models and can
be saved for reuse on new data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    MinMaxScaler, Normalizer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler,
    VectorIndexer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_array(cols: list[str]) -> Column:
    """The given numeric columns as one array<double>, in order."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def assemble(df: DataFrame, cols: list[str], out: str = "features") -> DataFrame:
    """Concatenate scalar (and vector) columns into one vector column."""
    return VectorAssembler(inputCols=cols, outputCol=out, handleInvalid="keep").transform(df)


def to_array(df: DataFrame, col: str = "features") -> DataFrame:
    return df.withColumn(col, vector_to_array(F.col(col)))


def normalize_rows(df: DataFrame, p: float = 2.0, col: str = "features") -> DataFrame:
    """Divide each vector by its p-norm; an all-zero vector stays zero."""
    out = Normalizer(inputCol=col, outputCol="_n", p=p).transform(df)
    return out.drop(col).withColumnRenamed("_n", col)


def standardize(df: DataFrame, col: str = "features") -> DataFrame:
    """Centre each slot and divide by its sample standard deviation (0 when constant)."""
    model = StandardScaler(inputCol=col, outputCol="_s", withMean=True, withStd=True).fit(df)
    return model.transform(df).drop(col).withColumnRenamed("_s", col)


def min_max_scale(df: DataFrame, col: str = "features") -> DataFrame:
    """Rescale each slot to [0, 1]; a constant slot becomes 0.5."""
    model = MinMaxScaler(inputCol=col, outputCol="_s").fit(df)
    return model.transform(df).drop(col).withColumnRenamed("_s", col)


def index_categorical_slots(df: DataFrame, max_categories: int = 4, col: str = "features"):
    """Re-index slots with at most ``max_categories`` values; returns (df, slots).

    Category indexes follow the ascending order of the slot's values (0.0,
    when present, is index 0). ``slots`` lists the categorical positions.
    """
    model = VectorIndexer(inputCol=col, outputCol="_i", maxCategories=max_categories,
                          handleInvalid="keep").fit(df)
    slots = sorted(model.categoryMaps.keys())
    return model.transform(df).drop(col).withColumnRenamed("_i", col), slots


def frequency_indexer(col: str, out: str | None = None, order: str = "frequencyDesc",
                      handle_invalid: str = "keep") -> StringIndexer:
    """Index a text column: most frequent value first, ties by value.

    With ``handle_invalid='keep'`` values unseen at fitting time get one extra
    index instead of failing the job.
    """
    return StringIndexer(inputCol=col, outputCol=out or f"{col}_idx", stringOrderType=order,
                         handleInvalid=handle_invalid)


def one_hot(df: DataFrame, index_col: str, out: str = "vector", drop_last: bool = True) -> DataFrame:
    """Indicator vector of an index column (the last category all zeros when dropped)."""
    model = OneHotEncoder(inputCols=[index_col], outputCols=[out], dropLast=drop_last).fit(df)
    return model.transform(df)


def feature_pipeline(categorical: list[str], numeric: list[str], label: str) -> Pipeline:
    """Indexers for the label and text columns plus an assembler -> (label, features).

    The assembled vector holds the text indexes first, then the numbers.
    """
    stages = [frequency_indexer(label, "label_idx")]
    stages += [frequency_indexer(c) for c in categorical]
    stages.append(VectorAssembler(inputCols=[f"{c}_idx" for c in categorical] + numeric,
                                  outputCol="features", handleInvalid="keep"))
    return Pipeline(stages=stages)
