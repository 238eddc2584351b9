"""Apply NumPy functions to each ticker's series, for calculations that window functions cannot express."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barwright.schemas import DOUBLE, schema


def with_series_columns(
    df: DataFrame,
    input_columns: Sequence[str],
    output_columns: Sequence[str],
    func: Callable[..., Sequence[np.ndarray]],
) -> DataFrame:
    """Replace ``input_columns`` with the ``output_columns`` that ``func`` computes from them.

    ``func`` receives one ticker's inputs as float arrays in date order and returns arrays of the
    same length; NaN represents null in both. ``df`` must have one row per ticker and date, so
    the size of each group is bounded by the number of dates.
    """
    passthrough_columns = [name for name in df.columns if name not in input_columns]

    def transform_group(table):
        table = table.sort_by("date")
        results = func(*(table[name].to_numpy() for name in input_columns))
        arrays = [pa.array(values, from_pandas=True) for values in results]
        return pa.table(
            [*table.select(passthrough_columns).columns, *arrays],
            names=[*passthrough_columns, *output_columns],
        )

    output_schema = schema(
        *df.select(*passthrough_columns).schema, **dict.fromkeys(output_columns, DOUBLE)
    )
    return df.groupBy("ticker").applyInArrow(transform_group, output_schema)
