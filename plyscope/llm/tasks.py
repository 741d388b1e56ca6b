"""Helpers for running Arrow UDFs over text and broadcasting models to Python workers."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Process texts in slices of about this size so that intermediate arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Update the text column, and ``n_chars`` if present, in rows where the ``text`` expression is not null."""
    temp_col = unique_column_name(docs, "new_text")
    updates = {"text": F.coalesce(temp_col, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.coalesce(
            F.length(temp_col).cast(docs.schema["n_chars"].dataType), "n_chars"
        )
    return docs.withColumn(temp_col, text).withColumns(updates).drop(temp_col)


def release_memory() -> None:
    """Release unused memory to the OS. Python workers are reused and would otherwise stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of about ``SLICE_BYTES`` each from a batch, without splitting any text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(end_offsets, end_offsets[start] + SLICE_BYTES))
        yield slice(start, stop)
        start = stop
    release_memory()


def text_udf_column(
    func: Callable, return_type: str, *extra_cols: Column, once: bool = False
) -> Column:
    """Return a ``return_type`` column computed by applying ``func`` to Arrow arrays of the text and ``extra_cols``.

    Set ``once`` if the result is both filtered on and selected. This marks the UDF as nondeterministic so that Spark
    does not evaluate it twice.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = (
            func(*(column[row_slice] for column in columns))
            for row_slice in iter_text_slices(columns[0])
        )
        return pa.chunked_array(
            [pa.array(values, arrow_type) for values in chunks], arrow_type
        ).combine_chunks()

    udf = F.arrow_udf(process_batch, spark_type)
    return (udf.asNondeterministic() if once else udf)(sanitized_text(), *extra_cols)


def shared(spark: SparkSession, value: object) -> Callable:
    """Broadcast an object of bounded size and return a getter that deserializes it once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})
    release_memory()

    def get_value():
        payload = broadcast.value
        if "value" not in payload:
            payload["value"] = cloudpickle.loads(payload.pop("packed"))
        return payload["value"]

    return get_value
