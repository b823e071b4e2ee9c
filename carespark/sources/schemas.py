"""Declared layout of the raw tables: column types, keys, required columns and references.

This is the data dictionary the loader, the quality checks and the staging
layer share. Column order is the declared order; the load order lists parents
before the tables that reference them.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S, D, TS, I = StringType(), DateType(), TimestampType(), IntegerType()
MONEY = DecimalType(10, 2)
BIG_MONEY = DecimalType(15, 2)
COORD = DecimalType(10, 6)


def _schema(*cols) -> StructType:
    return StructType([StructField(name, t, True) for name, t in cols])


TABLES: dict[str, StructType] = {
    "organizations": _schema(
        ("id", S), ("name", S), ("address", S), ("city", S), ("state", S), ("zip", S),
        ("lat", COORD), ("lon", COORD), ("phone", S), ("revenue", BIG_MONEY), ("utilization", I),
    ),
    "providers": _schema(
        ("id", S), ("organization", S), ("name", S), ("gender", S), ("speciality", S),
        ("address", S), ("city", S), ("state", S), ("zip", S), ("lat", COORD), ("lon", COORD),
        ("utilization", I),
    ),
    "payers": _schema(
        ("id", S), ("name", S), ("address", S), ("city", S), ("state_headquartered", S),
        ("zip", S), ("phone", S), ("amount_covered", BIG_MONEY), ("amount_uncovered", BIG_MONEY),
        ("revenue", BIG_MONEY), ("covered_encounters", I), ("uncovered_encounters", I),
        ("covered_medications", I), ("uncovered_medications", I), ("covered_procedures", I),
        ("uncovered_procedures", I), ("covered_immunizations", I), ("uncovered_immunizations", I),
        ("unique_customers", I), ("qols_avg", DecimalType(5, 4)), ("member_months", I),
    ),
    "patients": _schema(
        ("id", S), ("birthdate", D), ("deathdate", D), ("ssn", S), ("drivers", S),
        ("passport", S), ("prefix", S), ("first", S), ("last", S), ("suffix", S), ("maiden", S),
        ("marital", S), ("race", S), ("ethnicity", S), ("gender", S), ("birthplace", S),
        ("address", S), ("city", S), ("state", S), ("county", S), ("fips", S), ("zip", S),
        ("lat", COORD), ("lon", COORD), ("healthcare_expenses", BIG_MONEY),
        ("healthcare_coverage", BIG_MONEY), ("income", I),
    ),
    "encounters": _schema(
        ("id", S), ("start_time", TS), ("stop_time", TS), ("patient", S), ("organization", S),
        ("provider", S), ("payer", S), ("encounterclass", S), ("code", S), ("description", S),
        ("base_encounter_cost", MONEY), ("total_claim_cost", MONEY), ("payer_coverage", MONEY),
        ("reasoncode", S), ("reasondescription", S),
    ),
    "conditions": _schema(
        ("start_time", D), ("stop_time", D), ("patient", S), ("encounter", S), ("code", S),
        ("description", S),
    ),
    "medications": _schema(
        ("start_time", TS), ("stop_time", TS), ("patient", S), ("payer", S), ("encounter", S),
        ("code", S), ("description", S), ("base_cost", MONEY), ("payer_coverage", MONEY),
        ("dispenses", I), ("totalcost", MONEY), ("reasoncode", S), ("reasondescription", S),
    ),
    "procedures": _schema(
        ("start_time", TS), ("stop_time", TS), ("patient", S), ("encounter", S), ("code", S),
        ("description", S), ("base_cost", MONEY), ("reasoncode", S), ("reasondescription", S),
    ),
    "observations": _schema(
        ("date_time", TS), ("patient", S), ("encounter", S), ("category", S), ("code", S),
        ("description", S), ("value", S), ("units", S), ("type", S),
    ),
    "immunizations": _schema(
        ("date_time", TS), ("patient", S), ("encounter", S), ("code", I), ("description", S),
        ("base_cost", MONEY),
    ),
    "allergies": _schema(
        ("start_time", D), ("stop_time", D), ("patient", S), ("encounter", S), ("code", S),
        ("system", S), ("description", S), ("type", S), ("category", S), ("reaction1", S),
        ("description1", S), ("severity1", S), ("reaction2", S), ("description2", S), ("severity2", S),
    ),
    "careplans": _schema(
        ("id", S), ("start_time", D), ("stop_time", D), ("patient", S), ("encounter", S), ("code", S),
        ("description", S), ("reasoncode", S), ("reasondescription", S),
    ),
    "devices": _schema(
        ("start_time", TS), ("stop_time", TS), ("patient", S), ("encounter", S), ("code", S),
        ("description", S), ("udi", S),
    ),
    "payer_transitions": _schema(
        ("patient", S), ("memberid", S), ("start_year", I), ("end_year", I), ("payer", S),
        ("secondary_payer", S), ("plan_ownership", S), ("owner_name", S),
    ),
    "claims": _schema(
        ("id", S), ("patient_id", S), ("provider_id", S), ("primary_patient_insurance_id", S),
        ("secondary_patient_insurance_id", S), ("department_id", I), ("patient_department_id", I),
        *((f"diagnosis{k}", S) for k in range(1, 9)), ("referring_provider_id", S), ("appointment_id", S),
        ("current_illness_date", D), ("service_date", D), ("supervising_provider_id", S),
        ("status1", S), ("status2", S), ("statusp", S), ("outstanding1", MONEY), ("outstanding2", MONEY),
        ("outstandingp", MONEY), ("lastbilleddate1", D), ("lastbilleddate2", D), ("lastbilleddatep", D),
        ("healthcare_claim_type_id1", I), ("healthcare_claim_type_id2", I),
    ),
    "claims_transactions": _schema(
        ("id", S), ("claim_id", S), ("charge_id", I), ("patient_id", S), ("type", S), ("amount", MONEY),
        ("method", S), ("from_date", D), ("to_date", D), ("place_of_service", S), ("procedure_code", S),
        ("modifier1", S), ("modifier2", S), *((f"diagnosis_ref{k}", I) for k in range(1, 5)), ("units", I),
        ("department_id", I), ("notes", S), ("unit_amount", MONEY), ("transfer_out_id", I), ("transfer_type", S),
        ("payments", MONEY), ("adjustments", MONEY), ("transfers", MONEY), ("outstanding", MONEY),
        ("appointment_id", S), ("line_note", S), ("patient_insurance_id", S), ("fee_schedule_id", I),
        ("provider_id", S), ("supervising_provider_id", S),
    ),
}

# Parents first: a table is loaded after every table it references.
LOAD_ORDER = [
    "organizations", "providers", "payers", "patients", "encounters",
    "conditions", "medications", "procedures", "observations", "immunizations",
]
# Load levels: every table's parents sit in earlier levels, so tables of one
# level can load at the same time.
LOAD_LEVELS = [
    ["organizations", "payers", "patients"],
    ["providers"],
    ["encounters"],
    ["conditions", "medications", "procedures", "observations", "immunizations"],
]
REFERENCE_TABLES = ["organizations", "providers", "payers"]
FACT_TABLES = ["conditions", "medications", "procedures", "observations", "immunizations"]
CLINICAL_TABLES = ["patients", "encounters"] + FACT_TABLES

# Tables with a UUID primary key in column ``id``.
KEYED_TABLES = ["organizations", "providers", "payers", "patients", "encounters"]

# Required (NOT NULL) columns per table, in declared order.
REQUIRED: dict[str, list[str]] = {
    "organizations": ["id", "name"],
    "providers": ["id", "name"],
    "payers": ["id", "name"],
    "patients": ["id", "birthdate"],
    "encounters": ["id", "start_time", "patient"],
    "conditions": ["start_time", "patient"],
    "medications": ["start_time", "patient"],
    "procedures": ["patient"],
    "observations": ["date_time", "patient"],
    "immunizations": ["date_time", "patient"],
}

# Declared references: (child table, child column, parent table); each points at the parent's id.
REFERENCES: list[tuple[str, str, str]] = [
    ("providers", "organization", "organizations"),
    ("encounters", "patient", "patients"),
    ("encounters", "organization", "organizations"),
    ("encounters", "provider", "providers"),
    ("encounters", "payer", "payers"),
    ("conditions", "patient", "patients"),
    ("conditions", "encounter", "encounters"),
    ("medications", "patient", "patients"),
    ("medications", "encounter", "encounters"),
    ("medications", "payer", "payers"),
    ("procedures", "patient", "patients"),
    ("procedures", "encounter", "encounters"),
    ("observations", "patient", "patients"),
    ("observations", "encounter", "encounters"),
    ("immunizations", "patient", "patients"),
    ("immunizations", "encounter", "encounters"),
]

# Id and reference columns holding UUID text, per table.
UUID_COLUMNS: dict[str, list[str]] = {
    "organizations": ["id"],
    "providers": ["id", "organization"],
    "payers": ["id"],
    "patients": ["id"],
    "encounters": ["id", "patient", "organization", "provider", "payer"],
    "conditions": ["patient", "encounter"],
    "medications": ["patient", "encounter", "payer"],
    "procedures": ["patient", "encounter"],
    "observations": ["patient", "encounter"],
    "immunizations": ["patient", "encounter"],
}

# The care, insurance and billing extracts, which load on top of the ten tables above.
FURTHER_ORDER = ["allergies", "careplans", "devices", "payer_transitions", "claims", "claims_transactions"]
FURTHER_LEVELS = [FURTHER_ORDER[:-1], FURTHER_ORDER[-1:]]
FURTHER_KEYED = ["claims", "claims_transactions"]
FURTHER_REQUIRED: dict[str, list[str]] = {
    "allergies": ["start_time", "patient"],
    "careplans": ["start_time", "patient"],
    "devices": ["start_time", "patient"],
    "payer_transitions": ["patient"],
    "claims": ["id", "patient_id"],
    "claims_transactions": ["id"],
}
FURTHER_REFERENCES: list[tuple[str, str, str]] = [
    *((t, column, parent) for t in ("allergies", "careplans", "devices")
      for column, parent in (("patient", "patients"), ("encounter", "encounters"))),
    ("payer_transitions", "patient", "patients"),
    ("payer_transitions", "payer", "payers"),
    ("payer_transitions", "secondary_payer", "payers"),
    ("claims", "patient_id", "patients"),
    ("claims", "provider_id", "providers"),
    ("claims_transactions", "claim_id", "claims"),
    ("claims_transactions", "patient_id", "patients"),
    ("claims_transactions", "provider_id", "providers"),
]
FURTHER_UUID_COLUMNS: dict[str, list[str]] = {
    "allergies": ["patient", "encounter"],
    "careplans": ["id", "patient", "encounter"],
    "devices": ["patient", "encounter"],
    "payer_transitions": ["patient", "payer", "secondary_payer"],
    "claims": [
        "id", "patient_id", "provider_id", "primary_patient_insurance_id", "secondary_patient_insurance_id",
        "referring_provider_id", "appointment_id", "supervising_provider_id",
    ],
    "claims_transactions": [
        "id", "claim_id", "patient_id", "appointment_id", "patient_insurance_id", "provider_id", "supervising_provider_id",
    ],
}

# Landing-file header aliases, applied after lower-casing headers.
HEADER_ALIASES = {"start": "start_time", "stop": "stop_time", "date": "date_time"}

# Event-time column per clinical table (the column time filters and layouts use).
EVENT_TIME = {
    "encounters": "start_time",
    "conditions": "start_time",
    "medications": "start_time",
    "procedures": "start_time",
    "observations": "date_time",
    "immunizations": "date_time",
}


def columns(table: str) -> list[str]:
    return [f.name for f in TABLES[table].fields]


def is_keyed(table: str) -> bool:
    return table in KEYED_TABLES or table in FURTHER_KEYED


def required_columns(table: str) -> list[str]:
    return (REQUIRED | FURTHER_REQUIRED)[table]


def uuid_columns(table: str) -> list[str]:
    return (UUID_COLUMNS | FURTHER_UUID_COLUMNS)[table]


def parents(table: str) -> list[tuple[str, str]]:
    """(column, parent table) for each reference of ``table``."""
    return [(column, parent) for child, column, parent in REFERENCES + FURTHER_REFERENCES if child == table]
