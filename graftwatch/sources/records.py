"""Parse records from many files in a single scan, using each file's own header.

Column positions are resolved once per file and joined to the records, so the number of distinct
headers affects neither the query plan size nor the number of scans.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graftwatch.functions.cells import CellReader, cell_value, split_cells
from graftwatch.operators.joins import broadcast_if_small
from graftwatch.operators.rows import with_columns_evaluated_once


def split_records(
    records: DataFrame,
    files: DataFrame,
    positions: Mapping[str, Column] | None = None,
    keep: Sequence[str] = (),
    cell_reader: CellReader = cell_value,
) -> DataFrame:
    """Split the records of ``files`` into a ``cells`` array, which is null for malformed records.

    Args:
        files: Rows of the manifest.
        positions: Mapping from output column name to an expression on ``files`` that gives the index
            of the cell to extract.
        keep: Columns of ``files`` to include in the output.
    """
    positions = positions or {}
    position_aliases = {name: f"_place_{i}" for i, name in enumerate(positions)}
    layouts = files.select(
        "file_id",
        *keep,
        F.array_size("header").alias("_width"),
        *(positions[name].alias(alias) for name, alias in position_aliases.items()),
    )
    joined = records.join(broadcast_if_small(layouts), "file_id")
    parsed = with_columns_evaluated_once(
        joined, _cells=split_cells(F.col("record_text"), cell_reader)
    )
    cells = F.when(F.array_size("_cells") == F.col("_width"), F.col("_cells"))
    return parsed.select(
        *records.columns,
        *keep,
        cells.alias("cells"),
        *(F.get(cells, alias).alias(name) for name, alias in position_aliases.items()),
    )


def is_well_formed() -> Column:
    """Return a predicate matching records with the same number of cells as their file's header."""
    return F.col("cells").isNotNull()
