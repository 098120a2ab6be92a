"""Define a demographic customer segment and compare its usage with that of all other customers."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tallyband.plans.usage.feeds import counted_usage


@dataclass(frozen=True)
class Segment:
    """Segment criteria: a matching sex, plus either an age under ``age_below`` or both height and weight in range.

    Height bounds are exclusive and weight bounds are inclusive.
    """

    sex: str = "female"
    age_below: int = 25
    height: tuple[int, int] = (150, 170)
    weight: tuple[int, int] = (40, 50)

    def admits(self) -> Column:
        """Return the segment membership predicate. A null fails only the condition that references it."""
        min_height, max_height = self.height
        size_in_range = (
            (col("height") > min_height)
            & (col("height") < max_height)
            & col("weight").between(*self.weight)
        )
        return (col("sex") == self.sex) & (
            (col("age") < self.age_below) | size_in_range
        )


def filter_segment(people: DataFrame, segment: Segment = Segment()) -> DataFrame:
    """Return the people who match the segment criteria."""
    return people.filter(segment.admits())


def segment_category_usage(
    people: DataFrame, usage: DataFrame, segment: Segment = Segment()
) -> DataFrame:
    """Aggregate usage per level 1 category for mobile numbers inside and outside the segment.

    A number is in the segment if any of its owners is. Usage is pre-aggregated by number and category before the
    join, and members are deduplicated so that a shared number is joined only once.
    """
    members = (
        filter_segment(people, segment)
        .select("mobile_no", lit(True).alias("in_segment"))
        .distinct()
    )
    usage_by_number = (
        counted_usage(usage)
        .groupBy("mobile_no", col("category_level_1").alias("category_name"))
        .agg(
            F.sum("duration").alias("duration"), F.sum("total_byte").alias("total_byte")
        )
    )
    category_totals = (
        usage_by_number.join(members, "mobile_no", "left")
        .fillna({"in_segment": False})
        .groupBy("in_segment", "category_name")
        .agg(
            count("mobile_no").alias("numbers"),
            F.sum("duration").alias("total_visit_duration"),
            F.sum("total_byte").alias("total_volume_byte"),
        )
    )
    duration = col("total_visit_duration")
    return category_totals.withColumn(
        "duration_share",
        duration / F.sum(duration).over(Window.partitionBy("in_segment")),
    )
