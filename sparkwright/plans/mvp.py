"""Who is named most valuable player, learned from the players' own statistics."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwright.plans.matches import CORE_STATS, POSITIONING_STATS

PREDICTORS = CORE_STATS + POSITIONING_STATS
# All statistics are 0 or more, so a split can tell missing ones apart.
MISSING = -1.0
# Missing means that it never happened.
ZERO_IF_MISSING = {"goals_against_while_last_defender"}


def match_split(share: float = 0.3) -> Column:
    """train or test, by the match alone, so that the players of a match are never in both."""
    return F.when(F.pmod(F.xxhash64("replay_id"), F.lit(1000)) < int(1000 * share), "test").otherwise("train")


def _features() -> list[Column]:
    return [F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None)), F.lit(0.0 if c in ZERO_IF_MISSING else MISSING))
            .alias(c) for c in PREDICTORS]


def predict_mvp(players: DataFrame, trees: int = 40, depth: int = 8, seed: int = 42) -> DataFrame:
    """(replay_id, side, slot, split, mvp, probability, prediction) for each player row.

    A forest is fitted to the train rows; rows with missing values are learned
    from and scored too.  Its probabilities are shares of the train rows like
    this one, so they average to the share of mvp rows.  Where the train rows
    are all alike, that share is everyone's probability.
    """
    rows = players.select("replay_id", "side", "slot", match_split().alias("split"), "mvp", *_features())
    train = rows.filter("split = 'train'").withColumn("label", F.col("mvp").cast("double"))
    share = train.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        scored = rows.withColumn("probability", F.lit(float(share or 0)))
    else:
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, minInstancesPerNode=10, seed=seed,
                                        featureSubsetStrategy="onethird", probabilityCol="shares")
        model = Pipeline(stages=[VectorAssembler(inputCols=PREDICTORS, outputCol="features"), forest]).fit(train)
        scored = model.transform(rows).drop("prediction").withColumn("probability", vector_to_array("shares")[1])
    return scored.select("replay_id", "side", "slot", "split", "mvp", "probability",
                         (F.col("probability") > 0.5).alias("prediction"))
