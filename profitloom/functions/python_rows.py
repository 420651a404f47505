"""Python row processing for inputs Spark cannot parse: spreadsheets and unsupported JSON."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from decimal import Decimal
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_BATCH = 20_000

# Numbers that expand to more zeros than this cannot be reliably stored in any column.
_MAX_PADDING_ZEROS = 1_000_000


def expand_rows(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    input_cols: Sequence[str],
    func: Callable[..., Iterable[tuple]],
    schema: str,
    rows_per_batch: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Call `func` on each row's `input_cols`, prepending `passthrough_cols` to each output tuple.

    Rows move between the JVM and Python in Arrow batches of bounded length, regardless of how
    many rows one input row produces. `schema` is the output schema.
    """
    _register_pickle_by_value(func)
    output_schema = StructType.fromDDL(schema)
    new_types = to_arrow_schema(output_schema).types[len(passthrough_cols) :]

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            output_rows = (
                (row_index, *values)
                for row_index, row in enumerate(
                    zip(*batch.columns[len(passthrough_cols) :])
                )
                for values in func(*(scalar.as_py() for scalar in row))
            )
            while chunk := list(islice(output_rows, rows_per_batch)):
                row_indices, *new_cols = zip(*chunk)
                columns = (
                    batch.select(passthrough_cols).take(pa.array(row_indices)).columns
                )
                columns += [
                    pa.array(values, dtype)
                    for values, dtype in zip(new_cols, new_types)
                ]
                yield pa.RecordBatch.from_arrays(columns, names=output_schema.names)

    return df.selectExpr(*passthrough_cols, *input_cols).mapInArrow(
        flat_map_batches, output_schema
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small single-partition DataFrame from driver rows, without using Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(table, spark_schema).coalesce(1)


def format_plain_decimal(number_str: str) -> str:
    """Format a numeric string losslessly, without an exponent or trailing fractional zeros.

    Raises `ArithmeticError` if the number cannot be expanded.
    """
    if not Decimal(number_str.lower().partition("e")[0]):
        return "0"
    value = Decimal(number_str)
    if abs(value.adjusted()) > _MAX_PADDING_ZEROS + len(number_str):
        raise OverflowError(f"{number_str} has too many digits")
    text = format(value, "f")
    return text.rstrip("0").rstrip(".") if "." in text else text


def _register_pickle_by_value(func: Callable) -> None:
    """Serialize the code with the task so executors do not need this package installed."""
    for module in (__name__, func.__module__):
        cloudpickle.register_pickle_by_value(sys.modules[module])
