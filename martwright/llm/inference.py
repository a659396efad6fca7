"""Batch inference with a NumPy model over a DataFrame text column, using size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from martwright.frames import ColumnTypes, to_ddl
from martwright.llm.corpus import spread, unique_column_name

# A batch is flushed once it reaches this size. This is a soft limit: longer texts are never split.
MAX_BATCH_BYTES = 2**22

Model = Callable[[list[str]], Mapping[str, Sequence]]


def with_model_columns(
    df: DataFrame, input_col: str, output_fields: ColumnTypes, model: Model
) -> DataFrame:
    """Add ``output_fields`` as columns. ``model`` takes a list of texts and returns one value per text for each field.

    Nulls are passed as empty strings, and invalid UTF-8 is replaced with U+FFFD. Only ``input_col`` is sent to Python.
    """
    schema = StructType.fromDDL(to_ddl(output_fields))
    arrow_fields = list(to_arrow_type(schema))

    def predict(texts: pa.Array) -> pa.Array:
        results = [
            pa.StructArray.from_arrays(
                [pa.array(outputs[f.name], f.type) for f in arrow_fields],
                fields=arrow_fields,
            )
            for outputs in map(model, _batch_texts(texts))
        ]
        return (
            pa.concat_arrays(results)
            if results
            else pa.array([], pa.struct(arrow_fields))
        )

    # Mark the UDF as nondeterministic so that Spark does not evaluate it again for a filter on its result.
    predict_udf = arrow_udf(predict, schema).asNondeterministic()
    result_col = unique_column_name(df, "result")
    predictions = spread(df).withColumn(
        result_col, predict_udf(col(input_col).cast("binary"))
    )
    return predictions.withColumns(
        {name: col(result_col)[name] for name in output_fields}
    ).drop(result_col)


def _batch_texts(texts: pa.Array) -> Iterator[list[str]]:
    batch, batch_bytes = [], 0
    for value in texts:
        data = value.as_py() or b""
        batch.append(data.decode(errors="replace"))
        batch_bytes += len(data)
        if batch_bytes >= MAX_BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
