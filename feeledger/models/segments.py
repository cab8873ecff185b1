"""Cluster accounts by payment behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
)

from feeledger import rules
from feeledger.functions.amounts import sum_columns, share
from feeledger.operators.blanks import fill_blanks
from feeledger.sources.scratch import materialize

NUM_SEGMENTS = 4
SHARE_COLUMNS = ("paid_share", "aid_share", "fine_share")

_GRID_STEPS = 1000
_NUM_INITIALIZATIONS = 3


def build_payer_profiles(lines: DataFrame) -> DataFrame:
    """Return each billed account's share of dues paid, dues covered by aid, and lines that are fines."""

    def share_of_due(amount: Column) -> Column:
        return greatest(
            least(share(F.sum(amount), F.sum("due_amount")), lit(1.0)), lit(0.0)
        )

    return (
        fill_blanks(lines.filter(col("admno") != ""))
        .groupBy("admno")
        .agg(
            (F.sum("due_amount") > 0).alias("billed"),
            share_of_due(col("paid_amount")).alias("paid_share"),
            share_of_due(
                sum_columns(["concession_amount", "scholarship_amount"])
            ).alias("aid_share"),
            (count_if(col("f_name").contains(rules.FINE_KEYWORD)) / count("*")).alias(
                "fine_share"
            ),
        )
        .filter("billed")
        .drop("billed")
    )


def segment_payers(lines: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add a k-means `segment` to each payer profile, numbered in ascending order of paid share.

    Clusters are fitted to the cells of a fine grid, weighted by account count, so similar accounts
    form a single point. Each account is then assigned to the nearest centroid using its exact shares.
    """
    profiles = materialize(build_payer_profiles(lines), "payer-profiles")
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))
    grid_cells = materialize(
        profiles.groupBy(*[floor(col(name) * _GRID_STEPS) for name in SHARE_COLUMNS])
        .agg(
            array(*map(avg, SHARE_COLUMNS)).alias("point"), count("*").alias("accounts")
        )
        .select("point", "accounts"),
        "payer-cells",
    ).withColumn("features", array_to_vector(col("point")))
    k_means = KMeans(k=num_segments, weightCol="accounts", maxIter=30, solver="row")
    models = [
        k_means.setSeed(seed).fit(grid_cells) for seed in range(_NUM_INITIALIZATIONS)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = sorted(centroid.tolist() for centroid in best_model.clusterCenters())
    distances = array(
        *[
            sum(
                (col(name) - value) ** 2
                for name, value in zip(SHARE_COLUMNS, centroid, strict=True)
            )
            for centroid in centroids
        ]
    )
    return profiles.withColumn(
        "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
    )
