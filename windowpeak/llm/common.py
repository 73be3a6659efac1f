"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from windowpeak.workspace import new_folder


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that later
    steps neither compute it again nor depend on one executor."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def utf8_texts(column: pa.Array) -> list[bytes]:
    """An Arrow string column as UTF-8 bytes, null as empty."""
    return [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]


# A-Z in lower case; of the other ASCII characters only letters and digits stay.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """The runs of ASCII letters, digits and all other characters beyond ASCII,
    with A-Z in lower case."""
    return text.translate(_WORD_BYTES).split()


def map_texts(
    docs: DataFrame, columns: list[str], function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], added: str
) -> DataFrame:
    """Run ``function`` over batches of ``columns`` and the text, there named
    ``__text``; it returns ``columns`` and those that ``added`` declares."""
    new = docs.sparkSession.createDataFrame([], added).schema
    schema = StructType([*docs.select(*columns).schema.fields, *new.fields])
    return docs.select(*columns, F.col("text").alias("__text")).mapInArrow(function, schema)


def maybe_in(df: DataFrame, key: str, members: DataFrame, slots: int = 1 << 19) -> DataFrame:
    """The rows of ``df`` whose 64-bit ``key`` may be in ``members``.

    Keys are cut to ``slots`` values first, so what is broadcast has at most
    that many rows however many members there are. Every member's row passes;
    some others do too, and an exact join afterwards removes them.
    """
    slot = F.pmod(F.col(key), F.lit(slots)).cast("int")
    taken = members.select(slot.alias("__slot")).distinct()
    return (
        df.withColumn("__slot", slot)
        .join(F.broadcast(taken), "__slot", "left_semi")
        .drop("__slot")
    )
