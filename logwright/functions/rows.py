"""Schema-independent row and partition expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    floor,
    inline,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

TASKS_PER_GROUP = 1024


def pushdown_barrier(*columns: Column | str) -> Column:
    """Block predicate pushdown so that the given columns are evaluated only at this point in the plan.

    Catalyst pushes filters down by inlining the expressions they depend on, which would evaluate an expensive regex
    several times per row, even before an aggregation. It does not push them through a generator, so the columns are
    wrapped in one that emits exactly one row.
    """
    return inline(array(struct(*columns)))


def row_index_in_partition() -> Column:
    """Return the zero-based row index within a partition: the lower 33 bits of `monotonically_increasing_id`."""
    return monotonically_increasing_id().bitwiseAND((1 << 33) - 1)


def task_group() -> Column:
    """Return a group id shared by `TASKS_PER_GROUP` consecutive partitions.

    Each task builds its own sketch for a hot key. Merging per group first avoids sending them all to a single task.
    """
    return floor(spark_partition_id() / TASKS_PER_GROUP)
