"""Identify hub facilities from patient moves between facilities across consecutive doses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosetally.functions.values import sum_if
from dosetally.operators.aggregates import group_count
from dosetally.operators.filters import drop_empty
from dosetally.operators.page_rank import page_rank
from dosetally.plans.patients.visits import visit_order, visits
from dosetally.workspace import checkpoint_as_table


def facility_hub_scores(doses: DataFrame) -> DataFrame:
    """Return each facility's incoming move count and its PageRank ``score`` in the graph of patient moves."""
    facility_visits = visits(drop_empty(doses, ["local_codigo"]), target="local_codigo")
    source = F.nullif(F.lag("target").over(visit_order()), F.col("target"))
    edges = checkpoint_as_table(
        group_count(
            facility_visits.withColumn("source", source), ["source", "target"], "weight"
        )
    )

    is_move = F.col("source").isNotNull()
    facilities = edges.groupBy(F.col("target").alias("node")).agg(
        sum_if(is_move, "weight").alias("moves_in")
    )
    scores = page_rank(facilities.select("node"), edges.filter(is_move))
    return facilities.join(scores, "node").withColumnRenamed("node", "facility")
