"""Helpers for running vectorized Arrow/NumPy code in Spark tasks on size-bounded chunks."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from functools import cache
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.arrays import is_run_start, counts_to_offsets
from shelfcast.sources.folder import Folder
from shelfcast.sources.scratch import get_scratch_root

Columns = Mapping[str, Any]

CHUNK_BYTES = 1 << 20
# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
ROW_BYTES = 64


@cache
def ship_library(spark: SparkSession) -> None:
    """Zip this package and distribute it to the executors, unless it was already loaded from an archive."""
    package_dir = Path(__file__).parent.parent
    if not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for source in package_dir.rglob("*.py"):
            zip_file.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    scratch = Folder(spark, get_scratch_root(spark))
    name = f"{package_dir.name}-code-{uuid.uuid4().hex}"
    scratch.make_until_exit(name)
    scratch.write_bytes(f"{name}/{name}.zip", archive.getvalue())
    spark.sparkContext.addPyFile(scratch.path_of(f"{name}/{name}.zip"))


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)


def select_id_and_text(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Select the ID and text columns, replacing null texts with empty strings."""
    return df.select(F.col(id_col).cast("long"), text_or_empty())


def quoted(name: str) -> str:
    """Quote a column name so that Spark resolves it even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def arrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def chunk_bounds(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices that divide ``texts`` into chunks of at most ``limit`` bytes plus one text. No text is split."""
    starts = counts_to_offsets(pc.binary_length(texts).to_numpy() + ROW_BYTES)[:-1]
    boundaries = [*np.flatnonzero(is_run_start(starts // limit)).tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    text: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of ``df``, bounded by the byte size of the ``text`` column. Does not shuffle."""
    ship_library(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bounds in chunk_bounds(batch[text], chunk_bytes):
                yield pa.RecordBatch.from_pydict(
                    func(batch[bounds]), schema=output_schema
                )

    return df.mapInArrow(process_batches, schema)


def filter_texts(
    df: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the rows whose ``text`` satisfies ``predicate``, preserving all columns. Does not shuffle."""
    ship_library(df.sparkSession)

    def evaluate_predicate(texts):
        masks = [predicate(texts[bounds]) for bounds in chunk_bounds(texts)]
        return pa.array(np.concatenate([np.zeros(0, np.bool_), *masks]))

    return df.where(F.arrow_udf(evaluate_predicate, "boolean")(text_or_empty()))


def flat(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a column of numeric lists into a NumPy array."""
    return pc.list_flatten(column).to_numpy()


def list_sizes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(column).to_numpy()
