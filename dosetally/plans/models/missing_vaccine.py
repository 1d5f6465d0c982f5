"""Impute the vaccine label of unlabelled records.

The model is a decision list (Rivest, "Learning decision lists", 1987). For each feature value, such as a lot
or a facility-month pair, it learns the most frequent label and a confidence score. Each record is assigned
the label of its highest-confidence rule. The model is a DataFrame with one row per feature value, so neither
the lots nor the labels have to fit on one machine.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosetally.functions.labels import extract_label_regex
from dosetally.functions.text import is_filled, upper_key
from dosetally.functions.values import age_band, dose_step, parse_date
from dosetally.operators.aggregates import group_count
from dosetally.operators.joins import lookup_join
from dosetally.plans.models import is_held_out
from dosetally.workspace import checkpoint

log = logging.getLogger(__name__)

# Added to the denominator of each rule's confidence to penalise feature values seen only once or twice.
_SMOOTHING_PSEUDOCOUNT = 2
_FALLBACK_FEATURE = 0


def missing_vaccine_model(doses: DataFrame) -> DataFrame:
    """Return ``(seq, actual, predicted, confidence)`` for unlabelled records and held-out labelled records."""
    actual = F.when(
        is_filled("vacina_nome"), F.trim(extract_label_regex("vacina_nome"))
    )
    records = doses.select(
        "seq", actual.alias("actual"), _hashed_features().alias("clues")
    )
    is_training = F.col("actual").isNotNull() & ~is_held_out()
    rules = checkpoint(_learn_rules(records.filter(is_training)))
    majority_label, majority_share = rules.filter(
        F.col("clue") == _FALLBACK_FEATURE
    ).drop("clue").first() or ("", 0.0)

    to_predict = records.filter(~is_training).select(
        "seq", "actual", F.explode("clues").alias("clue")
    )
    best_rule = F.max(F.struct("confidence", "predicted"))
    predictions = checkpoint(
        lookup_join(to_predict, rules, "clue")
        .groupBy("seq", "actual")
        .agg(
            best_rule["predicted"].alias("predicted"),
            best_rule["confidence"].alias("confidence"),
        )
        .fillna({"predicted": majority_label, "confidence": majority_share})
    )
    accuracies = predictions.agg(
        _accuracy(F.col("predicted")), _accuracy(F.lit(majority_label))
    ).first()
    log.info(
        "Held-out accuracy: %s, against %s for always guessing %r",
        *accuracies,
        majority_label
    )
    return predictions


def _hashed_features() -> Column:
    lot = F.trim(upper_key("vacina_lote"))
    lot_series = F.regexp_extract(lot, r"^\D*\d?", 0)
    month = F.trunc(parse_date("vacina_data"), "month")
    cohort = [month, dose_step("vacina_dose"), age_band("paciente_idade")]
    features = {
        "lot": [lot],
        "lot series": [lot_series],
        "facility": [F.col("local_codigo"), month],
        "municipality": [F.col("paciente_municipio_codigo"), *cohort],
        "state": [upper_key("paciente_uf"), *cohort],
        "nation": cohort,
    }
    return F.array(
        *[F.xxhash64(F.lit(name), *values) for name, values in features.items()]
    )


def _learn_rules(training: DataFrame) -> DataFrame:
    """Return ``(clue, predicted, confidence)`` per feature value, plus a fallback rule learned from all rows."""
    observations = training.select(
        "actual", F.explode(F.array_append("clues", _FALLBACK_FEATURE)).alias("clue")
    )
    return (
        group_count(observations, ["clue", "actual"])
        .groupBy("clue")
        .agg(
            F.min_by("actual", F.struct(-F.col("count"), "actual")).alias("predicted"),
            (F.max("count") / (F.sum("count") + _SMOOTHING_PSEUDOCOUNT)).alias(
                "confidence"
            ),
        )
    )


def _accuracy(prediction: Column) -> Column:
    return F.round(F.avg((F.col("actual") == prediction).cast("int")), 4)
