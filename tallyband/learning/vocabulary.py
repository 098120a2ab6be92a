"""Collect the vocabulary that determines a model's dimensions."""

from pyspark.sql import DataFrame

MAX_CLASSES = 50_000


def collect_vocabulary(
    df: DataFrame, column: str, max_size: int = MAX_CLASSES
) -> tuple[str, ...]:
    """Return the column's distinct non-null values, sorted by code point.

    Raises ``ValueError`` above ``max_size`` values, since the model grows with its vocabulary and is sent to every task.
    """
    rows = df.select(column).dropna().distinct().limit(max_size + 1).collect()
    if len(rows) > max_size:
        raise ValueError(
            f"{column} has more than {max_size} different values, too many for one model"
        )
    return tuple(sorted(value for (value,) in rows))
