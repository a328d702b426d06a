"""Per-partition annotation with an expensive, caller-supplied annotator.

Some annotators (a trained tagger, a tokenizer model) are costly to build
but cheap to apply.  ``annotate_partitions`` builds the annotator once per
task and applies it to Arrow batches of rows, so the set-up cost is paid
per partition, not per row, and rows never pass through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame


def annotate_partitions(
    df: DataFrame,
    build: Callable[[], Callable[[pd.Series], pd.Series]],
    column: str,
    output: str,
    output_type: str,
) -> DataFrame:
    """Add ``output`` = annotator(``column``) using an annotator built once per partition.

    ``build`` is called inside each task and returns a function from a
    pandas Series of input values to a Series of annotations.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    schema = f"{schema}, `{output}` {output_type}"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        annotator = build()
        for pdf in batches:
            pdf = pdf.copy()
            pdf[output] = annotator(pdf[column])
            yield pdf

    return df.mapInPandas(run, schema)
