"""K-means clustering of each family's z vectors into operating states. Each iteration processes all families."""

from dataclasses import dataclass, replace
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metric_windows.columns import GROUP, LAYOUT, START
from metric_windows.files.scratch import reliable_checkpoint
from metric_windows.functions.arrays import evaluate_once, squared_distance, total
from metric_windows.learning.families import (
    FAMILY,
    MIN_FAMILY_WINDOWS,
    Z,
    family_id,
    fit_principal_axes,
)
from metric_windows.operators.joins import Lookup
from metric_windows.operators.registry import Registry


@dataclass(frozen=True)
class OperatingStates:
    """Per-family k-means model: the ``centers`` used for assignment and the clusters' ``means`` and ``sizes``."""

    families: Lookup

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Assign each vector a ``state_no`` and compute its distance from that state's mean."""
        assigned = self.families.join(vectors).withColumn(
            "state_no", _nearest_center_index("centers")
        )
        mean = F.get("means", "state_no")
        return assigned.select(
            GROUP,
            START,
            "state_no",
            F.sqrt(squared_distance(Z, mean)).alias("distance"),
        )

    def means(self, registry: Registry) -> DataFrame:
        """Return one row per family and non-empty state, with its ``mean`` vector and the matching layout."""
        layouts = registry.table.select(LAYOUT).distinct().select(family_id(), LAYOUT)
        states = self.families.join(layouts).select(
            "*", F.posexplode("means").alias("state_no", "mean")
        )
        with_sizes = states.select(
            FAMILY,
            LAYOUT,
            "state_no",
            F.get("sizes", "state_no").alias("n_windows"),
            "mean",
        )
        return with_sizes.filter(F.col("n_windows") > 0)


def fit_states(
    vectors: DataFrame,
    n_states: int = 3,
    tolerance: float = 0.025,
    min_windows: int = MIN_FAMILY_WINDOWS,
) -> OperatingStates:
    """Run Lloyd's algorithm until the fraction of vectors that would be reassigned is at most ``tolerance``.

    Centers are initialized at evenly spaced quantiles along each family's principal axis, so no sampling or random
    seed is needed. Each iteration is one aggregation, so a large family is distributed across all tasks. Each
    also reduces the sum of squared distances, so the loop converges without an iteration limit.
    """
    offsets = [
        NormalDist().inv_cdf((state + 0.5) / n_states) for state in range(n_states)
    ]

    def init_center(offset: Column) -> Column:
        return F.zip_with(
            "mean", "axis", lambda mean, axis: mean + axis * offset * F.col("axis_std")
        )

    initial_centers = F.transform(F.lit(offsets), init_center)
    initial_model = fit_principal_axes(vectors, min_windows).select(
        FAMILY, initial_centers.alias("centers"), initial_centers.alias("means")
    )
    families = Lookup.measured(reliable_checkpoint(initial_model), FAMILY)
    families = replace(
        families, table=reliable_checkpoint(_run_lloyd_iteration(vectors, families))
    )
    while True:
        next_model = reliable_checkpoint(_run_lloyd_iteration(vectors, families))
        reassigned_fraction = next_model.agg(
            F.sum("n_moved") / F.sum(total(F.col("sizes")))
        ).collect()[0][0]
        if (reassigned_fraction or 0.0) <= tolerance:
            return OperatingStates(families)
        families = replace(families, table=next_model)


def _nearest_center_index(centers_col: str) -> Column:
    distances = F.transform(
        centers_col,
        lambda center, i: F.struct(squared_distance(Z, center), i.alias("index")),
    )
    return F.array_min(distances)["index"]


def _run_lloyd_iteration(vectors: DataFrame, families: Lookup) -> DataFrame:
    """Use the current means as centers, recompute the cluster means and count the reassigned vectors."""
    assigned = families.join(vectors).withColumn(
        "state_no", evaluate_once(_nearest_center_index("means"))
    )
    flagged = assigned.withColumn(
        "moved", F.col("state_no") != _nearest_center_index("centers")
    )
    exploded = flagged.select(
        FAMILY, "state_no", "moved", F.posexplode(Z).alias("place", "number")
    )
    coordinates = exploded.groupBy(FAMILY, "state_no", "place").agg(
        F.avg("number").alias("number"),
        F.count("*").alias("members"),
        F.count_if("moved").alias("newcomers"),
    )
    aggregates = {
        "coordinates": F.sort_array(
            F.collect_list(F.struct("state_no", "place", "number", "members"))
        ),
        "n_newcomers": F.sum(F.when(F.col("place") == 0, F.col("newcomers"))),
    }

    def update_state(center: Column, state_no: Column) -> Column:
        """Return a state's new mean and size. An empty state keeps its center so state indices stay stable."""
        state_coords = F.filter(
            "coordinates", lambda coordinate: coordinate["state_no"] == state_no
        )
        mean = F.when(F.size(state_coords) > 0, state_coords["number"]).otherwise(
            center
        )
        return F.struct(
            mean.alias("mean"),
            F.coalesce(F.get(state_coords, 0)["members"], F.lit(0)).alias("size"),
        )

    return (
        families.summarize(coordinates, [], aggregates)
        .select(
            FAMILY,
            F.col("means").alias("centers"),
            F.transform("means", update_state).alias("states"),
            "n_newcomers",
        )
        .select(FAMILY, "centers", "states.mean", "states.size", "n_newcomers")
        .toDF(FAMILY, "centers", "means", "sizes", "n_moved")
    )
