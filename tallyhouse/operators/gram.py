"""Gram matrix (X^T X) of a tall sparse matrix, such as a buyer-item matrix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from tallyhouse.functions.arithmetic import ColumnOrName, as_column


def gram_matrix(
    entries: DataFrame,
    row: ColumnOrName,
    column: str,
    value: ColumnOrName,
    tile: int = 1024,
) -> DataFrame:
    """Compute the non-zero dot `product` of each pair of columns with `left` <= `right`.

    `entries` must have integer column ids and at most one value per row and column. To avoid
    exploding each row into pairs, a task multiplies one batch of rows at a time, in dense tiles of
    at most `tile` columns, and emits only that batch's partial sums.
    """

    # Nested so that it is pickled by value: executors do not need this package installed.
    def multiply_batches(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            cells = batch.column("cells")
            row_indices = np.repeat(
                np.arange(len(cells)), cells.value_lengths().to_numpy()
            )
            col_ids, values = (field.to_numpy() for field in cells.flatten().flatten())
            unique_ids, col_indices = np.unique(col_ids, return_inverse=True)

            def build_tile(start):
                block = np.zeros((len(cells), min(tile, len(unique_ids) - start)))
                in_tile = (col_indices >= start) & (col_indices < start + tile)
                block[row_indices[in_tile], col_indices[in_tile] - start] = values[
                    in_tile
                ]
                return block

            for left_start in range(0, len(unique_ids), tile):
                block = build_tile(left_start)
                for right_start in range(left_start, len(unique_ids), tile):
                    sums = (
                        np.triu(block.T @ block)
                        if left_start == right_start
                        else block.T @ build_tile(right_start)
                    )
                    left, right = sums.nonzero()
                    yield pa.record_batch(
                        [
                            unique_ids[left_start + left],
                            unique_ids[right_start + right],
                            sums[left, right],
                        ],
                        names=["left", "right", "product"],
                    )

    cell = struct(
        col(column).cast("bigint"), as_column(value).cast("double").alias("_value")
    )
    return (
        entries.groupBy(row)
        .agg(collect_list(cell).alias("cells"))
        .select("cells")
        .mapInArrow(multiply_batches, "left bigint, right bigint, product double")
        .groupBy("left", "right")
        .agg(F.sum("product").alias("product"))
    )
