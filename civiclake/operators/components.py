"""Connected components by iterated min-label propagation.

Each vertex starts labelled with itself; every round a vertex takes the smallest label
among itself and its neighbours, until no label changes. Rounds are bounded by the
component diameter. Each round is a join plus an aggregate over the edge list, and the
label table is checkpointed every round (to the session's checkpoint folder) so the
lineage stays short and a lost executor only recomputes from the last checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from civiclake.operators.materialize import materialize


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each vertex with the smallest vertex id of its component: (id, component).

    ``vertices`` has a column ``id``; ``edges`` has ``src`` and ``dst`` (treated as undirected).
    """
    undirected = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    undirected = undirected.where(F.col("src") != F.col("dst")).distinct().transform(materialize)
    labels = vertices.select("id", F.col("id").alias("component")).distinct().transform(materialize)
    while True:
        offered = undirected.join(labels.withColumnRenamed("id", "dst"), "dst").select(
            F.col("src").alias("id"), F.col("component").alias("offer")
        )
        best = offered.groupBy("id").agg(F.min("offer").alias("offer"))
        updated = labels.join(best, "id", "left").select(
            "id",
            F.when(F.col("offer").isNotNull() & (F.col("offer") < F.col("component")), F.col("offer"))
            .otherwise(F.col("component"))
            .alias("component"),
            (F.col("offer").isNotNull() & (F.col("offer") < F.col("component"))).alias("changed"),
        )
        updated = updated.transform(materialize)
        changed = updated.where("changed").limit(1).count()
        labels = updated.select("id", "component")
        if changed == 0:
            return labels
