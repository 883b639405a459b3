"""Cluster accounts by activity profile, using k-means on their 24 hourly shares of active energy.

Clusters are initialised by the quarter of the day that contains each account's peak hour. No iteration
can increase the sum of squared errors (SSE), so the result is at least as good as that initial
assignment, and no random seed is needed. Each iteration is one aggregation of per-cluster statistics.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from pulselake.functions.sql import double_array_literal, aliased_columns, with_columns
from pulselake.sources.workspace import materialize

_HOURS_PER_DAY = 24
_NUM_CLUSTERS = 4
_PEAK_QUARTER = f"int((array_position(profile, array_max(profile)) - 1) div {_HOURS_PER_DAY // _NUM_CLUSTERS})"

# If a cluster has less than this share of the accounts, k-means is rerun without its centroid.
_SMALL_SHARE = 0.05

# Differences between shares below this are floating-point noise caused by summation order.
_SHARE_EPSILON = 1e-9

Centroids = dict[int, list[float]]


def build_activity_profiles(readings: DataFrame, min_hours: int = 6) -> DataFrame:
    """Return active energy shares by hour of day for each account with at least ``min_hours`` active hours."""
    active_df = readings.filter("date IS NOT NULL AND active_energy_kj > 0")
    hourly_df = active_df.groupBy(
        "account_id", *aliased_columns(hour="hour(date)")
    ).agg(*aliased_columns(kj="sum(active_energy_kj)"))
    accounts_df = hourly_df.groupBy("account_id").agg(
        *aliased_columns(
            active_hours="int(count(*))",
            total="sum(kj)",
            by_hour="map_from_entries(collect_list(struct(hour, kj)))",
        )
    )
    profile_expr = f"transform(sequence(0, {_HOURS_PER_DAY - 1}), hour -> coalesce(by_hour[hour], 0) / total)"
    return accounts_df.filter(f"active_hours >= {min_hours}").select(
        "account_id", "active_hours", *aliased_columns(profile=profile_expr)
    )


def _squared_distance(centroid: list[float]) -> str:
    return f"aggregate(zip_with(profile, {double_array_literal(centroid)}, (a, b) -> a - b), 0D, (sum, gap) -> sum + gap * gap)"


def _nearest_cluster(centroids: Centroids) -> str:
    candidates = ", ".join(
        f"struct({_squared_distance(centroid)} AS gap, {cluster_id} AS cluster)"
        for cluster_id, centroid in centroids.items()
    )
    return f"array_min(array({candidates})).cluster"


@dataclass(frozen=True)
class _Grouping:
    """A cluster assignment expression and its share statistics per cluster and hour."""

    assignment: str
    cells: list[Row]

    @classmethod
    def of(
        cls, profiles: DataFrame, assignment: str, previous_assignment: str = "-1"
    ) -> "_Grouping":
        assigned_df = with_columns(
            profiles, cluster=assignment, previous=previous_assignment
        )
        shares_df = assigned_df.selectExpr(
            "cluster", "previous", "posexplode(profile) AS (hour, share)"
        )
        aggregates = aliased_columns(
            mean="avg(share)",
            highest="max(share)",
            scatter="var_pop(share) * count(*)",
            accounts="count(*)",
            moved="count_if(cluster <> previous)",
        )
        return cls(
            assignment,
            sorted(shares_df.groupBy("cluster", "hour").agg(*aggregates).collect()),
        )

    @property
    def sizes(self) -> dict[int, int]:
        return {row.cluster: row.accounts for row in self.cells}

    @property
    def means(self) -> Centroids:
        return {
            cluster_id: [row.mean for row in self.cells if row.cluster == cluster_id]
            for cluster_id in self.sizes
        }

    @property
    def scatter(self) -> float:
        """The total within-cluster sum of squared errors (SSE)."""
        return sum(row.scatter for row in self.cells)

    @property
    def moved_share(self) -> float:
        """The fraction of accounts that changed cluster since the previous assignment."""
        return sum(row.moved for row in self.cells) / sum(
            row.accounts for row in self.cells
        )

    def extra_centre(self) -> Centroids:
        """Seed an empty cluster, if any, with a centroid that splits another along the hour with the highest SSE."""
        empty_clusters = set(range(_NUM_CLUSTERS)) - self.sizes.keys()
        max_sse_row = max(self.cells, key=lambda row: row.scatter)
        if (
            not empty_clusters
            or max_sse_row.highest - max_sse_row.mean < _SHARE_EPSILON
        ):
            return {}
        new_centroid = self.means[max_sse_row.cluster]
        new_centroid[max_sse_row.hour] += (max_sse_row.highest - max_sse_row.mean) / 100
        return {min(empty_clusters): new_centroid}


def _run_kmeans(
    profiles: DataFrame, clustering: _Grouping, tolerance: float
) -> _Grouping:
    """Iterate until no empty cluster can be seeded and the fraction of reassigned accounts is within ``tolerance``."""
    while True:
        extra_centroid = clustering.extra_centre()
        next_clustering = _Grouping.of(
            profiles,
            _nearest_cluster(clustering.means | extra_centroid),
            clustering.assignment,
        )
        if not extra_centroid and next_clustering.moved_share <= tolerance:
            return clustering
        # The loop terminates because the SSE must decrease and there are finitely many assignments.
        if next_clustering.scatter >= clustering.scatter:
            raise RuntimeError(
                f"the clusters don't settle: {next_clustering.moved_share:.1%} of the accounts keep moving"
            )
        clustering = next_clustering


def cluster_profiles(profiles: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return each account's ``cluster`` and squared distance to its centroid.

    K-means converges once the fraction of accounts closer to another centroid is at most ``tolerance``.
    """
    profiles = materialize(profiles, "profiles")
    initial_clustering = _Grouping.of(profiles, _PEAK_QUARTER)
    if not initial_clustering.cells:
        return with_columns(profiles, cluster="0", squared_distance="0D").drop(
            "profile"
        )
    best = _run_kmeans(profiles, initial_clustering, tolerance)

    # A few outliers can occupy a cluster that would be better used to separate two real segments.
    min_cluster_size = _SMALL_SHARE * sum(best.sizes.values())
    retained_centroids = {
        cluster_id: centroid
        for cluster_id, centroid in best.means.items()
        if best.sizes[cluster_id] >= min_cluster_size
    }
    if len(retained_centroids) < len(best.sizes):
        reseeded = _run_kmeans(
            profiles,
            _Grouping.of(profiles, _nearest_cluster(retained_centroids)),
            tolerance,
        )
        best = min(best, reseeded, key=lambda clustering: clustering.scatter)

    distance_branches = " ".join(
        f"WHEN {cluster_id} THEN {_squared_distance(centroid)}"
        for cluster_id, centroid in best.means.items()
    )
    assigned_df = with_columns(profiles, cluster=best.assignment)
    return with_columns(
        assigned_df, squared_distance=f"CASE cluster {distance_branches} END"
    ).drop("profile")
