"""Read text files of any size as delimited segments, in order within each input split."""

import sys
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COMPRESSED_PATTERN = r"\.(gz|bz2|deflate)$"


def is_small_file(max_bytes: int) -> Column:
    """Return whether a file is uncompressed and at most `max_bytes` long, using only the file listing metadata."""
    return (col("_metadata.file_size") <= max_bytes) & ~col(
        "_metadata.file_name"
    ).rlike(_COMPRESSED_PATTERN)


def read_text_segments(
    spark: SparkSession, path: str, delimiter: str, file_filter: Column | str = "true"
) -> DataFrame:
    """Read the `text` between delimiters in each `file` under `path`. `split` is the input split's start offset.

    `file_filter` is a predicate on a file's `_metadata`. Files that don't match are not opened.
    """
    segments = spark.read.text(path, lineSep=delimiter, recursiveFileLookup=True)
    return segments.filter(file_filter).select(
        col("_metadata.file_path").alias("file"),
        unix_micros("_metadata.file_modification_time").alias("modified_micros"),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("text"),
    )


def group_consecutive_rows(
    batches: Iterable[pa.RecordBatch], *key_columns: str
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by `key_columns` into (key, batch iterator) pairs. Keys must not be null."""

    def slice_by_key() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_changed = reduce(
                pc.or_,
                (
                    pc.not_equal(batch[name][1:], batch[name][:-1])
                    for name in key_columns
                ),
            )
            for start, end in pairwise(
                [0, *(np.flatnonzero(key_changed) + 1).tolist(), len(batch)]
            ):
                yield tuple(batch[name][start].as_py() for name in key_columns), batch[
                    start:end
                ]

    return (
        (key, map(itemgetter(1), group))
        for key, group in groupby(slice_by_key(), itemgetter(0))
    )
