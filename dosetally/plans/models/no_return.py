"""Predict the risk that a patient does not return, using only their first record."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosetally.functions.text import trim_white_space, upper_key
from dosetally.functions.values import age_band, utc_date
from dosetally.plans.models import is_held_out
from dosetally.plans.patients.visits import dated_doses, visit_order
from dosetally.workspace import checkpoint

log = logging.getLogger(__name__)

RETURN_DAYS = 180

_MAX_ITERATIONS = 500
_FIRST_RECORD = (
    "seq",
    "vacina_codigo",
    "vacina_dose",
    "vacina_grupo_codigo",
    "paciente_idade",
    "paciente_sexo",
    "paciente_uf",
    "paciente_municipio_codigo",
    "local_municipio_codigo",
    "sistema_origem",
)


def no_return_risk_model(doses: DataFrame) -> DataFrame:
    """Return ``(paciente_id, held_out, no_return, risk)`` for every patient, scored by logistic regression.

    ``no_return`` is true if no further dose followed within 180 days, and null until that period has
    elapsed. The model is trained on patients with a known outcome, excluding the held-out set.
    """
    output_columns = ["paciente_id", "held_out", "no_return"]
    features = _features()
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=2**14
    )
    patients = checkpoint(
        hasher.transform(_outcomes(doses).withColumns(features)).select(
            *output_columns, "features"
        )
    )
    examples = patients.withColumn("label", F.col("no_return").cast("double"))

    has_label = F.col("no_return").isNotNull()
    scored = checkpoint(
        _with_risk(examples, examples.filter(has_label & ~F.col("held_out"))).select(
            *output_columns, "risk"
        )
    )
    log.info(
        "Held-out area under the ROC curve: %s",
        area_under_roc(scored.filter(has_label & F.col("held_out"))),
    )
    return scored


def area_under_roc(scored: DataFrame) -> float | None:
    """Return the ROC AUC of ``risk`` for labelled patients, or ``None`` unless both classes are present."""
    if scored.select("no_return").distinct().count() < 2:
        return None
    labelled = scored.withColumn("label", F.col("no_return").cast("double"))
    return round(
        BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0).evaluate(
            labelled
        ),
        4,
    )


def _outcomes(doses: DataFrame) -> DataFrame:
    """Return each patient's first record, with the ``held_out`` flag and ``no_return`` label."""
    last_received_date = doses.agg(utc_date(F.max("received_at"))).scalar()
    deadline = F.date_add("day", RETURN_DAYS)
    no_return = F.col("next_day").isNull() | (F.col("next_day") > deadline)
    return (
        dated_doses(doses)
        .groupBy("paciente_id", "day")
        .agg(F.min_by(F.struct(*_FIRST_RECORD), "seq").alias("record"))
        .withColumns(
            {
                "visit_no": F.row_number().over(visit_order()),
                "next_day": F.lead("day").over(visit_order()),
            }
        )
        .filter(F.col("visit_no") == 1)
        .select(
            "paciente_id",
            "day",
            "record.*",
            F.when(deadline <= last_received_date, no_return).alias("no_return"),
        )
        .withColumn("held_out", is_held_out())
    )


def _features() -> dict[str, Column]:
    dose = trim_white_space("vacina_dose")
    categorical_features = {
        "product": F.col("vacina_codigo"),
        "dose": dose,
        "product_dose": F.concat_ws(" ", "vacina_codigo", dose),
        "priority_group": F.col("vacina_grupo_codigo"),
        "age_band": age_band("paciente_idade"),
        "sex": upper_key("paciente_sexo"),
        "state": upper_key("paciente_uf"),
        "travelled": F.col("paciente_municipio_codigo")
        != F.col("local_municipio_codigo"),
        "quarter": F.trunc("day", "quarter"),
        "source": F.col("sistema_origem"),
    }
    return {name: value.cast("string") for name, value in categorical_features.items()}


def _with_risk(examples: DataFrame, training: DataFrame) -> DataFrame:
    """Add ``risk``, falling back to the smoothed base rate if either class is missing from the training set."""
    num_patients, num_positives = training.agg(
        F.count("*"), F.count_if("no_return")
    ).first()
    if num_positives in (0, num_patients):
        return examples.withColumn(
            "risk", F.lit((num_positives + 1) / (num_patients + 2))
        )
    model = LogisticRegression(regParam=0.01, maxIter=_MAX_ITERATIONS, tol=1e-4).fit(
        training
    )
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        log.warning(
            "The regression had not converged after %d iterations", _MAX_ITERATIONS
        )
    return model.transform(examples).withColumn(
        "risk", vector_to_array("probability")[1]
    )
