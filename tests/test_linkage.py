"""Tests for patient record linkage. All patients defined here are synthetic."""

import math
import random
from collections import Counter, namedtuple
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosetally.plans.patients.continuations import continuation_links
from dosetally.plans.patients.linkage import patient_record_linkage
from dosetally.sources.tables import load_table
from tests.made_up import create_doses_df

FIRST = ("1ª Dose", "2021-05-01")
SECOND = ("2ª Dose", "2021-07-01")
BOOSTER = ("Reforço", "2021-12-01")
Dose = namedtuple("Dose", "step day home postcode facility product priority_group")


def make_dose_record(patient_id, birth_date, dose, **overrides):
    person = {
        "paciente_id": patient_id,
        "paciente_nascimento": birth_date,
        "paciente_sexo": "F",
    }
    address = {"paciente_municipio_codigo": "1", "paciente_cep": "11111"}
    return (
        person | address | {"vacina_dose": dose[0], "vacina_data": dose[1]} | overrides
    )


def test_links_records_of_same_person_and_separates_distinct_people(spark):
    people = [
        # The second dose has a different ID, and the booster has a placeholder birth date.
        [
            make_dose_record("a", "1950-01-01", FIRST),
            make_dose_record("a2", "1950-01-01", SECOND),
            make_dose_record("a", "1900-01-01", BOOSTER),
        ],
        # Two people share one catch-all ID.
        [
            make_dose_record("b", "1960-01-01", FIRST),
            make_dose_record("all", "1960-01-01", SECOND),
        ],
        [
            make_dose_record("all", "1970-01-01", FIRST),
            make_dose_record(None, "1970-01-01", SECOND, paciente_sexo="f"),
        ],
        # Same postcode and birth date, but not linked because each has a first dose.
        [make_dose_record("c", "1980-01-01", FIRST)],
        [make_dose_record("d", "1980-01-01", ("1ª Dose", "2021-05-09"))],
        # Not linked because the booster predates the other patient's first dose.
        [make_dose_record("e", "1985-01-01", ("1ª Dose", "2022-05-01"))],
        [make_dose_record("f", "1985-01-01", BOOSTER)],
        # The postcode determines which of two candidates the second dose belongs to.
        [
            make_dose_record("g", "1990-01-01", FIRST),
            make_dose_record("g2", "1990-01-01", SECOND),
        ],
        [
            make_dose_record(
                "h", "1990-01-01", ("1ª Dose", "2021-05-09"), paciente_cep="22222"
            )
        ],
        # A patient who relocated and has an additional ID in each municipality.
        [
            make_dose_record("i2", "1995-01-01", FIRST),
            make_dose_record("i", "1995-01-01", SECOND),
            make_dose_record("i", "1995-01-01", BOOSTER, paciente_municipio_codigo="2"),
            make_dose_record(
                "i3",
                "1995-01-01",
                ("2º Reforço", "2022-06-01"),
                paciente_municipio_codigo="2",
            ),
        ],
        # Records with no identifying fields.
        [{}],
        [{"paciente_id": ""}],
    ]
    linked_df = patient_record_linkage(
        create_doses_df(spark, [dose for doses in people for dose in doses])
    )
    rows = iter(linked_df.orderBy("seq").collect())
    for doses in people:
        person_rows = [next(rows) for _ in doses]
        ids = {dose.get("paciente_id") for dose in doses} - {"all", "", None}
        assert {(row.person_id, row.personal_ids) for row in person_rows} == {
            (person_rows[0].seq, len(ids))
        }, doses
        assert all(row.shared_id == (row.paciente_id == "all") for row in person_rows)


def test_splits_id_on_combined_conflicts_but_not_on_single_data_entry_error(spark):
    conflicting_fields = {"paciente_sexo": "M", "paciente_municipio_codigo": "2"}
    repeat_first_dose = ("1ª Dose", "2021-08-01")
    records_by_id = {
        "same birthday": [
            ("1950-01-01", FIRST, {}),
            ("1950-01-01", repeat_first_dose, conflicting_fields),
        ],
        "no birthday": [
            ("1951-01-01", FIRST, {}),
            (None, repeat_first_dose, conflicting_fields),
        ],
        "swapped": [("1952-03-04", FIRST, {}), ("1952-04-03", SECOND, {})],
        "mistyped": [
            ("1953-03-04", FIRST, {}),
            ("1953-03-04", SECOND, {}),
            ("1983-03-04", BOOSTER, {}),
        ],
        "its second id": [("1953-03-04", ("2º Reforço", "2022-06-01"), {})],
        "moved": [
            ("1954-01-01", FIRST, {}),
            ("1954-01-01", SECOND, conflicting_fields),
        ],
    }
    doses = [
        make_dose_record(patient_id, dob, dose, **overrides)
        for patient_id, records in records_by_id.items()
        for dob, dose, overrides in records
    ]
    rows = (
        patient_record_linkage(create_doses_df(spark, doses)).orderBy("seq").collect()
    )
    assert [row.person_id for row in rows] == [1, 2, 3, 4, 5, 5, 7, 7, 7, 7, 11, 11]
    assert {row.paciente_id for row in rows if row.shared_id} == {
        "same birthday",
        "no birthday",
    }


def test_finds_best_match_among_candidates_with_closer_or_equal_dose_dates(spark):
    def make_record(patient_id, dob, dose, facility="A", postcode="11111"):
        vaccine_fields = {"vacina_codigo": "85", "vacina_grupo_codigo": "201"}
        return make_dose_record(
            patient_id,
            dob,
            dose,
            local_codigo=facility,
            paciente_cep=postcode,
            **vaccine_fields,
        )

    doses = [
        make_record(f"usual {n}", f"1940-01-{n + 1:02}", dose)
        for n in range(20)
        for dose in (FIRST, SECOND)
    ]
    for dob, days in {
        "1950-01-01": ["2021-05-05", "2021-05-06"],
        "1960-01-01": [FIRST[1]] * 2,
    }.items():
        decoys_before, decoys_after = (
            [
                make_record(
                    f"same facility {dob} {n}", dob, (FIRST[0], day), postcode="22222"
                ),
                make_record(
                    f"same postcode {dob} {n}", dob, (FIRST[0], day), facility="B"
                ),
            ]
            for n, day in enumerate(days)
        )
        doses += [
            *decoys_before,
            make_record(f"host {dob}", dob, FIRST),
            *decoys_after,
            make_record(f"stray {dob}", dob, SECOND),
        ]
        # Add first doses on another date so that no linkage block can be merged into a single dose history.
        doses += [
            make_record(f"far {dob} {code}", dob, (FIRST[0], "2021-02-01"), "C", code)
            for code in ("11111", "22222")
        ]
    person_ids = {
        row.paciente_id: row.person_id
        for row in patient_record_linkage(create_doses_df(spark, doses)).collect()
    }
    assert [
        person_ids[f"stray {dob}"] == person_ids[f"host {dob}"]
        for dob in ("1950-01-01", "1960-01-01")
    ] == [True, True]
    assert len(set(person_ids.values())) == len(person_ids) - 2


def find_links_brute_force(histories: list[list[Dose]]) -> list[tuple[int, int]]:
    def get_interval_key(prev_dose, next_dose):
        return (
            prev_dose.step,
            prev_dose.product,
            next_dose.step,
            (next_dose.day - prev_dose.day).days // 7,
        )

    interval_counts = Counter(
        get_interval_key(*pair) for doses in histories for pair in pairwise(doses)
    )
    transition_counts = Counter(key[:3] for key in interval_counts.elements())

    def compute_match_odds(prev_dose, next_dose, fills_gap):
        weights = {
            "facility": (3.0, -1.0),
            "postcode": (1.1, -2.3),
            "priority_group": (0.5, -4.0),
        }
        weights |= {"product": (1.3, -2.5)} if next_dose.step == 2 else {}
        value_pairs = {
            field: (getattr(prev_dose, field), getattr(next_dose, field))
            for field in weights
        }
        field_score = sum(
            weights[field][a != b] for field, (a, b) in value_pairs.items() if a and b
        )
        key = get_interval_key(prev_dose, next_dose)
        return math.exp(field_score + 2.5 * fills_gap) * max(
            26 * interval_counts[key] / (transition_counts[key[:3]] + 26), 0.02
        )

    proposed_links = {}
    for source_id, doses in enumerate(histories):
        step, candidate_counts, scores = doses[0].step, Counter(), {}
        for target_id, target_doses in enumerate(histories):
            prior_doses = [
                dose for dose in target_doses if step - 2 <= dose.step <= step
            ]
            if prior_doses and prior_doses[-1].step != step:
                candidate_counts[fills_gap := target_doses[-1].step > step] += 1
                merged_history = sorted(dose[:2] for dose in doses + target_doses)
                if all(
                    a[0] < b[0] and a[1] <= b[1] for a, b in pairwise(merged_history)
                ):
                    scores[target_id] = compute_match_odds(
                        prior_doses[-1], doses[0], fills_gap
                    )
        target_id = max(scores, key=scores.get, default=None)
        if scores and scores[target_id] >= 0.85 * (
            sum(scores.values()) + max(candidate_counts.values())
        ):
            proposed_links.setdefault((target_id, step), []).append(
                (-scores[target_id], source_id)
            )
    return [
        (min(proposals)[1], target_id)
        for (target_id, _), proposals in proposed_links.items()
    ]


def test_continuation_links_match_brute_force_pairwise_scoring(spark):
    rng, histories = random.Random(0), []
    for _ in range(900):
        day, doses = date(2021, 1, 1) + timedelta(rng.randrange(300)), []
        base_values = [
            str(rng.randrange(cardinality)) for cardinality in (100, 100, 3, 10)
        ]
        for step in range(1, rng.randint(2, 4) + 1):
            doses.append(
                Dose(
                    step,
                    day,
                    "1",
                    *(rng.choice([value] * 18 + [None, "0"]) for value in base_values),
                )
            )
            day += timedelta(rng.choice([56] * 12 + [84, -3]))
        reassigned = [
            dose for dose in doses if rng.random() < (0, 0.8, 0.2, 0.2)[dose.step - 1]
        ]
        histories += filter(
            None,
            [
                reassigned,
                *[[dose for dose in doses if dose not in reassigned]]
                * rng.choice([1] * 9 + [2]),
            ],
        )

    fields = ", ".join(f"{name} string" for name in Dose._fields[2:])
    schema = f"first_seq long, doses array<struct<step int, day date, {fields}>>"
    demographics = {
        "birth_date": F.lit(date(1950, 1, 1)),
        "sex": F.lit("F"),
        "ethnic_group": F.lit(""),
    }
    fragments_df = spark.createDataFrame(
        list(enumerate(histories)), schema
    ).withColumns(demographics)
    expected = find_links_brute_force(histories)
    assert len(expected) > 100
    assert sorted(map(tuple, continuation_links(fragments_df).collect())) == sorted(
        expected
    )


def compute_recall_and_precision(doses_df: DataFrame) -> tuple[float, float]:
    """Reassign about 10% of second doses to new patient IDs and return the recall and precision of relinking them."""
    is_reassigned = (F.col("vacina_dose") == "2ª Dose") & (
        F.pmod(F.xxhash64("paciente_id"), F.lit(10)) == 0
    )
    new_id = F.when(is_reassigned, F.concat("paciente_id", F.lit("+"))).otherwise(
        F.col("paciente_id")
    )
    linked_pdf = (
        patient_record_linkage(doses_df.withColumn("paciente_id", new_id))
        .toArrow()
        .to_pandas()
    )
    assert len(linked_pdf) == doses_df.count() and linked_pdf["seq"].is_unique

    unshared_pdf = linked_pdf[
        ~linked_pdf["shared_id"] & (linked_pdf["paciente_id"].str.len() > 1)
    ]
    person_ids = dict(zip(unshared_pdf["paciente_id"], unshared_pdf["person_id"]))
    id_counts = dict(zip(unshared_pdf["paciente_id"], unshared_pdf["personal_ids"]))
    reassigned_ids = [
        patient_id
        for patient_id in person_ids
        if patient_id.endswith("+") and patient_id[:-1] in person_ids
    ]
    true_positives = sum(
        person_ids[patient_id] == person_ids[patient_id[:-1]]
        for patient_id in reassigned_ids
    )
    assert len(reassigned_ids) > 1200
    return true_positives / len(reassigned_ids), true_positives / sum(
        id_counts[patient_id] > 1 for patient_id in reassigned_ids
    )


def test_relinks_reassigned_doses_to_original_patients(spark, large_dir):
    recall, precision = compute_recall_and_precision(
        load_table(spark, large_dir, "dose_records")
    )
    print(f"recall {recall:.4f}, precision {precision:.4f}")
    assert recall > 0.9 and precision > 0.99


def test_linkage_stays_accurate_with_largest_municipality_scaled_100x(spark, large_dir):
    """Replicate each patient 100 times, jittering birth dates by up to two years and dose dates by up to two months."""
    doses_df = load_table(spark, large_dir, "dose_records")
    municipality_df = doses_df.where(
        F.col("paciente_municipio_codigo")
        == doses_df.agg(F.mode("paciente_municipio_codigo")).first()[0]
    )

    def jitter_date(column: str, max_days: int):
        offset = (
            F.pmod(
                F.hash(F.lit(column), "paciente_id", "copy"), F.lit(2 * max_days + 1)
            )
            - max_days
        )
        return F.date_add(
            F.nullif(F.col(column), F.lit("1900-01-01")).try_cast("date"), offset
        ).cast("string")

    id_cols = ("paciente_id", "document_id")
    replica_cols = {
        name: F.concat(F.nullif(F.col(name), F.lit("")), F.lit("/"), "copy")
        for name in id_cols
    }
    replica_cols |= {
        "paciente_nascimento": jitter_date("paciente_nascimento", 730),
        "vacina_data": jitter_date("vacina_data", 60),
    }
    replicated_df = municipality_df.repartition(8).withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(99)))
    )
    recall, precision = compute_recall_and_precision(
        replicated_df.withColumns(
            replica_cols | {"seq": F.col("seq") * 100 + F.col("copy")}
        )
    )
    print(f"recall {recall:.4f}, precision {precision:.4f}")
    assert recall > 0.9 and precision > 0.99
