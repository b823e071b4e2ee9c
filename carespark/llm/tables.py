"""Reading a collection's tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from carespark.session import workspace


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written once to the shared folder and read back.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    path = workspace(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def may_be_sampled(place: Column, size: int, total: int) -> Column:
    """True for the rows among which the ``size`` least 64-bit hashes ``place`` of ``total`` lie.

    Filtering by it before ``orderBy(place).limit(size)`` keeps every task from sending
    ``size`` rows of its own to the driver.
    """
    share = (size + 8 * size**0.5) / max(total, 1)
    return place <= F.lit(min(int(share * 2**64) - 2**63, 2**63 - 1))


def computed(df: DataFrame, column: str, make: Callable[[], Callable[[object], Iterable]], schema: str) -> DataFrame:
    """``df`` with ``column`` replaced by the columns of ``schema``, computed from its values.

    ``make()`` runs once per task and returns the function from one value (or None) to
    one row of new values. The other columns pass through unchanged, nulls included.
    """
    new = StructType.fromDDL(schema)
    kinds = [to_arrow_type(f.dataType) for f in new]

    def rows(batches):
        function = make()
        for batch in batches:
            place = batch.schema.get_field_index(column)
            values = list(zip(*(function(v.as_py()) for v in batch.column(place)))) or [()] * len(kinds)
            rest = [batch.column(i) for i in range(batch.num_columns) if i != place]
            names = [n for n in batch.schema.names if n != column] + new.names
            yield pa.RecordBatch.from_arrays(rest + [pa.array(v, k) for v, k in zip(values, kinds)], names)

    return df.mapInArrow(rows, StructType(df.drop(column).schema.fields + new.fields))
