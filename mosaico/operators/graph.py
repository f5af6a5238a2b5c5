"""Connected components of records linked through shared keys.

Records and link keys form a bipartite graph (a record is linked to each of
its keys); no record-to-record pair is ever materialised, so a key shared by
a third of all records costs one edge per record, not a quadratic blow-up.

Labels are propagated by alternating minimums until nothing changes:

    key label    = min label of its records          (map-side combined min)
    record label = min(own label, labels of its keys) (map-side combined min)

followed by a pointer-jumping step (a record adopts its label's label), which
shortens long chains geometrically. Each round's labels are written to the
shared folder, so the lineage stays one round deep, a lost executor only
repeats the current round, and Spark plans each round by real sizes (estimates
carried through a checkpoint multiply from round to round).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mosaico.operators.skew import DEFAULT_THRESHOLD, hot_keys, salted_join
from mosaico.session import written


def connected_components(nodes: DataFrame, edges: DataFrame, node_cols: list[str],
                         hot_threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` holds the node columns ``node_cols`` (one row per node);
    ``edges`` holds ``node_cols`` plus a ``link`` column: nodes sharing a
    ``link`` value are connected. Returns ``node_cols`` plus ``label``, a struct
    of the smallest member's ``node_cols``.
    """
    me = F.struct(*[F.col(c) for c in node_cols])
    labels = nodes.select(me.alias("node")).distinct().withColumn("label", F.col("node"))
    links = edges.select(me.alias("node"), "link").distinct()
    links = written(links, "links")
    labels = written(labels, "labels")
    # Links shared by very many records are spread over several tasks when
    # their label is sent back to the records (see operators.skew).
    hot = written(hot_keys(links, ["link"], hot_threshold), "hot-links")
    any_hot = hot.count() > 0
    # Labels only ever decrease, so this ends.
    while True:
        key_label = (links.join(labels, "node").groupBy("link")
                     .agg(F.min("label").alias("klabel")))
        sent_back = (salted_join(links, key_label, ["link"], "inner", hot=hot) if any_hot
                     else links.join(key_label, "link"))
        via_keys = sent_back.groupBy("node").agg(F.min("klabel").alias("m"))
        step = (labels.join(via_keys, "node", "left")
                .select("node", F.least("label", F.coalesce("m", "label")).alias("label"),
                        F.col("label").alias("old")))
        # Pointer jumping: adopt the label of your label.
        hop = step.select(F.col("node").alias("_n"), F.col("label").alias("_l"))
        jumped = (step.join(hop, step.label == hop._n, "left")
                  .select("node", F.least("label", F.coalesce("_l", "label")).alias("label"), "old"))
        jumped = written(jumped.withColumn("changed", F.col("label") != F.col("old")).drop("old"), "labels")
        labels = jumped.drop("changed")
        if jumped.where("changed").isEmpty():
            return labels.select(*[F.col(f"node.{c}").alias(c) for c in node_cols], "label")
