"""Coverage, dose intervals and return rates, aggregated from patient visits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosetally.campaign import UNKNOWN_LABEL, UNKNOWN_CODE
from dosetally.functions.text import default_if_empty, upper_key
from dosetally.functions.values import dose_step, percent
from dosetally.operators.aggregates import group_count
from dosetally.operators.joins import lookup_join
from dosetally.operators.quantiles import with_cumulative_weights, histogram_median
from dosetally.operators.ranking import TOP_N, top_n_exact
from dosetally.plans.patients.visits import dated_doses, visit_order, visits

MIN_DAYS_BETWEEN_DOSES = 14


def municipal_coverage(doses: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Return vaccinated residents per 100 inhabitants, counting each patient in their latest known municipality."""
    code_lookup = municipalities.select(
        F.col("municipality_code").alias("paciente_municipio_codigo"),
        "municipality_code",
    )
    residence = F.col("municipality_code")
    patient_days = (
        lookup_join(dated_doses(doses), code_lookup, "paciente_municipio_codigo")
        .groupBy("paciente_id", "day")
        .agg(
            F.max_by(residence, F.when(residence.isNotNull(), F.col("seq"))).alias(
                "municipality_code"
            )
        )
    )
    patients = patient_days.groupBy("paciente_id").agg(
        F.max_by(residence, F.when(residence.isNotNull(), F.col("day"))).alias(
            "municipality_code"
        ),
        F.count("*").alias("days"),
    )
    resident_counts = patients.groupBy(residence).agg(
        F.count("*").alias("patients"),
        F.count_if(F.col("days") > 1).alias("patients_two_doses"),
    )
    coverage = F.when(F.col("population") > 0, percent("patients", "population"))
    return (
        municipalities.join(resident_counts, "municipality_code", "left")
        .fillna(0, ["patients", "patients_two_doses"])
        .select(
            residence,
            "state",
            "patients",
            "patients_two_doses",
            coverage.alias("coverage_pct"),
        )
    )


def dose_intervals_and_switches(doses: DataFrame) -> DataFrame:
    """Return the count and interval statistics, in days, for each pair of products given at consecutive visits."""
    transitions = visits(
        doses, code=default_if_empty("vacina_codigo", UNKNOWN_CODE)
    ).select(
        F.col("code").alias("from_code"),
        F.lead("code").over(visit_order()).alias("to_code"),
        F.datediff(F.lead("day").over(visit_order()), "day").alias("gap"),
    )
    group_keys = ["from_code", "to_code"]
    histogram = group_count(
        transitions.filter(F.col("gap").isNotNull()), [*group_keys, "gap"]
    )
    return (
        with_cumulative_weights(histogram, group_keys, "gap")
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("pairs"),
            F.min("gap").alias("min_days"),
            F.max("gap").alias("max_days"),
            (F.sum(F.col("gap") * F.col("count")) / F.sum("count")).alias("mean_days"),
            histogram_median("gap").alias("median_days"),
        )
    )


def top_vaccine_sequences(
    doses: DataFrame, regions: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Return each region's top ``n`` vaccine sequences of two or more visits, formatted as ``401>401>403``."""
    sorted_visits = F.sort_array(F.collect_list(F.struct("day", "code", "state")))
    patients = (
        visits(
            doses,
            code=default_if_empty("vacina_codigo", UNKNOWN_CODE),
            state="paciente_uf",
        )
        .groupBy("paciente_id")
        .agg(sorted_visits.alias("visits"))
        .filter(F.size("visits") > 1)
    )
    keys = [
        upper_key(F.col("visits")[0]["state"]).alias("state"),
        F.array_join("visits.code", ">").alias("history"),
    ]
    counts = (
        lookup_join(patients.select(*keys), regions, "state")
        .fillna(UNKNOWN_LABEL, "region")
        .transform(group_count, ["region", "history"], "patients")
    )
    return top_n_exact(counts, ["region"], "patients", "history", n).select(
        "region", "position", "history", "patients"
    )


def cohort_return_rates(doses: DataFrame, regions: DataFrame) -> DataFrame:
    """Count returning patients, overall and within 90 and 180 days, by state and month of the first visit."""
    first_visits = (
        visits(doses, state=upper_key("paciente_uf"))
        .withColumn("wait", F.datediff(F.lead("day").over(visit_order()), "day"))
        .withColumn("visit_no", F.row_number().over(visit_order()))
        .filter(F.col("visit_no") == 1)
    )
    state = F.when(F.col("region").isNotNull(), F.col("state")).otherwise(UNKNOWN_LABEL)
    return (
        lookup_join(first_visits, regions, "state")
        .groupBy(state.alias("state"), F.trunc("day", "month").alias("cohort_month"))
        .agg(
            F.count("*").alias("patients"),
            F.count_if(F.col("wait") <= 90).alias("within_90"),
            F.count_if(F.col("wait") <= 180).alias("within_180"),
            F.count("wait").alias("returned"),
        )
        .withColumn("returned_pct", percent("returned", "patients"))
    )


def dose_schedule_faults(
    doses: DataFrame, min_days: int = MIN_DAYS_BETWEEN_DOSES
) -> DataFrame:
    """Count return visits and vaccination schedule violations per facility state.

    Each visit is compared with the patient's previous visit. It is a violation if it repeats that dose,
    goes back to an earlier dose, skips a dose, or occurs fewer than ``min_days`` days later.
    """
    doses_with_step = doses.filter(dose_step("vacina_dose").isNotNull())
    visit_deltas = visits(
        doses_with_step,
        step=dose_step("vacina_dose"),
        state=upper_key(default_if_empty("local_uf", "")),
    ).select(
        "state",
        (F.col("step") - F.lag("step").over(visit_order())).alias("advance"),
        F.datediff("day", F.lag("day").over(visit_order())).alias("gap"),
    )
    step_delta, gap = F.col("advance"), F.col("gap")
    violations = {
        "repeated": step_delta == 0,
        "backwards": step_delta < 0,
        "skipped": step_delta > 1,
        "too_soon": gap < min_days,
    }
    return (
        visit_deltas.filter(gap.isNotNull())
        .groupBy("state")
        .agg(
            F.count("*").alias("return_visits"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in violations.items()
            ],
            percent(
                F.count_if((step_delta != 1) | (gap < min_days)), F.count("*")
            ).alias("faulty_pct"),
        )
    )
