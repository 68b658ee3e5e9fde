"""Declarative specs of the eleven common-data-model tables.

One ``TableSpec`` per table holds everything the stages need: the EAV domain name, the typed
stage-0 columns in their consumer order, the deduplication rule, the vocabulary rule and the
publish rule.  The stage functions in :mod:`cdmspark.operators` are generic and read these specs,
so a table is added or changed here and nowhere else.

Column lists are written as ``"name type"`` text in the order the tables are delivered.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _cols(text: str) -> tuple[tuple[str, str], ...]:
    out = []
    for part in text.split(","):
        name, typ = part.split()
        out.append((name, typ))
    return tuple(out)


@dataclass(frozen=True)
class VocabRule:
    """How stage 2 maps a table's source values to standard concepts.

    kind ``code``: split ``source_col`` as ``code|system``, join the code crosswalk.  With
    ``domain`` set, only crosswalk rows of that target domain match and unmatched rows are
    dropped; without it all rows are kept and an unmatched row gets a null concept.
    kind ``visit``: like ``code`` on the visit crosswalk, packed as ``system|code``, rows kept.
    kind ``valueset``: bare codes matched within fixed code systems, one per target column.
    """

    kind: str
    source_col: str = ""
    concept_col: str = ""
    source_concept_col: str | None = None
    domain: str | None = None
    valuesets: tuple[tuple[str, str, str], ...] = ()  # (source col, code system, target col)


@dataclass(frozen=True)
class TableSpec:
    name: str
    domain: str
    id_col: str
    columns: tuple[tuple[str, str], ...]
    dedupe_keys: tuple[str, ...] | None = None  # None: exact-duplicate removal only
    prefer: tuple[str, ...] = ()
    exact_first: bool = False
    exact_dedupe: bool = False  # stage 1 removes exact repeats only
    vocab: VocabRule | None = None
    required: tuple[str, ...] = ()
    concept_names: tuple[tuple[str, str], ...] = ()  # (id column, name column)
    publish_columns: tuple[str, ...] = ()
    upper_cols: tuple[str, ...] = ()
    offset_timestamps: bool = False  # timestamps apply the UTC offset instead of dropping it
    copy_cols: tuple[tuple[str, str], ...] = field(default=())  # (new column, copied column)

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def type_of(self, col: str) -> str:
        return dict(self.columns)[col]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, _TYPES[t], True) for c, t in self.columns])

    def ddl(self) -> str:
        return ", ".join(f"{c} {t}" for c, t in self.columns)


# Columns every stage-0 table carries after its own: the extracting mapping, the partner and the
# source file of the record.
_TAIL = "cfg_name string, data_partner_id int, filename string"

# Code systems of the three person value sets (HL7 administrative gender, race, CDC ethnicity).
GENDER_SYSTEM = "2.16.840.1.113883.5.1"
RACE_SYSTEM = "2.16.840.1.113883.5.104"
ETHNICITY_SYSTEM = "2.16.840.1.113883.6.238"

PERSON = TableSpec(
    name="person",
    domain="Person",
    id_col="person_id",
    columns=_cols(
        "person_id bigint, gender_concept_id int, year_of_birth int, month_of_birth int, "
        "day_of_birth int, birth_datetime timestamp_ntz, race_concept_id int, "
        "ethnicity_concept_id int, location_id bigint, provider_id bigint, care_site_id bigint, "
        "person_source_value string, gender_source_value string, gender_source_concept_id int, "
        "race_source_value string, race_source_concept_id int, ethnicity_source_value string, "
        "ethnicity_source_concept_id int, " + _TAIL
    ),
    dedupe_keys=("person_id",),
    prefer=("gender_concept_id", "ethnicity_concept_id", "race_concept_id"),
    vocab=VocabRule(
        kind="valueset",
        valuesets=(
            ("gender_source_value", GENDER_SYSTEM, "gender_concept_id"),
            ("race_source_value", RACE_SYSTEM, "race_concept_id"),
            ("ethnicity_source_value", ETHNICITY_SYSTEM, "ethnicity_concept_id"),
        ),
    ),
    required=("person_id", "gender_concept_id", "year_of_birth", "race_concept_id",
              "ethnicity_concept_id"),
    publish_columns=(
        "person_id", "global_person_id", "gender_concept_id", "year_of_birth", "month_of_birth",
        "day_of_birth", "birth_datetime", "race_concept_id", "ethnicity_concept_id",
        "location_id", "provider_id", "care_site_id", "person_source_value",
        "gender_source_value", "gender_source_concept_id", "race_source_value",
        "race_source_concept_id", "ethnicity_source_value", "ethnicity_source_concept_id",
        "data_partner_id",
    ),
    copy_cols=(("global_person_id", "person_id"),),
)

VISIT_OCCURRENCE = TableSpec(
    name="visit_occurrence",
    domain="Visit",
    id_col="visit_occurrence_id",
    columns=_cols(
        "visit_source_value string, person_id bigint, visit_occurrence_id bigint, "
        "visit_source_concept_id int, preceding_visit_occurrence_id bigint, "
        "discharge_to_concept_id int, admitting_source_concept_id int, care_site_id bigint, "
        "provider_id bigint, visit_concept_id int, visit_start_date date, "
        "visit_start_datetime timestamp_ntz, visit_end_date date, "
        "visit_end_datetime timestamp_ntz, visit_type_concept_id int, "
        "admitting_source_value string, discharge_to_source_value string, " + _TAIL
    ),
    dedupe_keys=("visit_occurrence_id",),
    prefer=("visit_concept_id",),
    vocab=VocabRule(kind="visit", source_col="visit_source_value", concept_col="visit_concept_id"),
    required=("visit_occurrence_id", "person_id", "visit_concept_id", "visit_start_date",
              "visit_end_date", "visit_type_concept_id"),
    publish_columns=(
        "visit_occurrence_id", "person_id", "visit_concept_id", "visit_start_date",
        "visit_start_datetime", "visit_end_date", "visit_end_datetime", "visit_type_concept_id",
        "provider_id", "care_site_id", "visit_source_value", "visit_source_concept_id",
        "admitting_source_value", "admitting_source_concept_id", "discharge_to_source_value",
        "discharge_to_concept_id", "preceding_visit_occurrence_id", "data_partner_id",
    ),
)

CONDITION_OCCURRENCE = TableSpec(
    name="condition_occurrence",
    domain="Condition",
    id_col="condition_occurrence_id",
    columns=_cols(
        "condition_occurrence_id bigint, person_id bigint, condition_concept_id int, "
        "condition_start_date date, condition_start_datetime timestamp_ntz, "
        "condition_end_date date, condition_end_datetime timestamp_ntz, "
        "condition_type_concept_id int, condition_status_concept_id int, stop_reason string, "
        "provider_id bigint, visit_occurrence_id bigint, visit_detail_id bigint, "
        "condition_source_value string, condition_source_concept_id int, "
        "condition_status_source_value string, " + _TAIL
    ),
    dedupe_keys=("condition_occurrence_id", "person_id", "condition_concept_id",
                 "condition_start_date", "condition_source_value", "filename"),
    prefer=("visit_occurrence_id",),
    vocab=VocabRule(kind="code", source_col="condition_source_value",
                    concept_col="condition_concept_id",
                    source_concept_col="condition_source_concept_id", domain="Condition"),
    required=("condition_occurrence_id", "person_id", "condition_concept_id",
              "condition_start_date", "condition_type_concept_id"),
    concept_names=(("condition_concept_id", "condition_concept_name"),),
    publish_columns=(
        "condition_occurrence_id", "person_id", "condition_concept_id", "condition_start_date",
        "condition_start_datetime", "condition_end_date", "condition_end_datetime",
        "condition_type_concept_id", "condition_status_concept_id", "stop_reason",
        "provider_id", "visit_occurrence_id", "visit_detail_id", "condition_source_value",
        "condition_source_concept_id", "condition_status_source_value", "data_partner_id",
        "condition_concept_name",
    ),
)

DRUG_EXPOSURE = TableSpec(
    name="drug_exposure",
    domain="Drug",
    id_col="drug_exposure_id",
    columns=_cols(
        "visit_detail_id bigint, sig string, verbatim_end_date date, visit_occurrence_id bigint, "
        "provider_id bigint, days_supply int, quantity float, person_id bigint, "
        "drug_exposure_id bigint, drug_concept_id int, drug_exposure_start_date date, "
        "drug_exposure_start_datetime timestamp_ntz, drug_exposure_end_date date, "
        "drug_exposure_end_datetime timestamp_ntz, drug_type_concept_id int, stop_reason string, "
        "refills int, route_concept_id int, lot_number string, drug_source_value string, "
        "drug_source_concept_id int, route_source_value string, dose_unit_source_value string, "
        + _TAIL
    ),
    dedupe_keys=("drug_exposure_id", "person_id", "drug_exposure_start_date", "filename"),
    prefer=("visit_occurrence_id", "drug_source_value"),
    vocab=VocabRule(kind="code", source_col="drug_source_value", concept_col="drug_concept_id",
                    source_concept_col="drug_source_concept_id", domain="Drug"),
    required=("drug_exposure_id", "person_id", "drug_concept_id", "drug_exposure_start_date",
              "drug_exposure_end_date", "drug_type_concept_id"),
    concept_names=(
        ("drug_concept_id", "drug_concept_name"),
        ("drug_type_concept_id", "drug_type_concept_name"),
        ("route_concept_id", "route_concept_name"),
        ("drug_source_concept_id", "drug_source_concept_name"),
    ),
    publish_columns=(
        "drug_exposure_id", "person_id", "drug_concept_id", "drug_exposure_start_date",
        "drug_exposure_start_datetime", "drug_exposure_end_date", "drug_exposure_end_datetime",
        "verbatim_end_date", "drug_type_concept_id", "stop_reason", "refills", "quantity",
        "days_supply", "sig", "route_concept_id", "lot_number", "provider_id",
        "visit_occurrence_id", "visit_detail_id", "drug_source_value", "drug_source_concept_id",
        "route_source_value", "dose_unit_source_value", "data_partner_id", "drug_concept_name",
        "drug_type_concept_name", "route_concept_name", "drug_source_concept_name",
    ),
)

DEVICE_EXPOSURE = TableSpec(
    name="device_exposure",
    domain="Device",
    id_col="device_exposure_id",
    columns=_cols(
        "visit_detail_id bigint, visit_occurrence_id bigint, provider_id bigint, "
        "person_id bigint, device_exposure_id bigint, device_concept_id int, "
        "device_exposure_start_date date, device_exposure_start_datetime timestamp_ntz, "
        "device_exposure_end_date date, device_exposure_end_datetime timestamp_ntz, "
        "device_type_concept_id int, unique_device_id string, quantity int, "
        "device_source_value string, device_source_concept_id int, " + _TAIL
    ),
    dedupe_keys=("device_exposure_id", "person_id", "device_concept_id",
                 "device_exposure_start_date", "filename"),
    prefer=("visit_occurrence_id", "device_source_value"),
    exact_first=True,
    vocab=VocabRule(kind="code", source_col="device_source_value",
                    concept_col="device_concept_id",
                    source_concept_col="device_source_concept_id", domain="Device"),
    required=("device_exposure_id", "person_id", "device_concept_id",
              "device_exposure_start_date", "device_type_concept_id"),
    concept_names=(
        ("device_concept_id", "device_concept_name"),
        ("device_type_concept_id", "device_type_concept_name"),
        ("device_source_concept_id", "device_source_concept_name"),
    ),
    publish_columns=(
        "device_exposure_id", "person_id", "device_concept_id", "device_exposure_start_date",
        "device_exposure_start_datetime", "device_exposure_end_date",
        "device_exposure_end_datetime", "unique_device_id", "device_type_concept_id",
        "quantity", "provider_id", "visit_occurrence_id", "visit_detail_id",
        "device_source_value", "device_source_concept_id", "data_partner_id",
        "device_concept_name", "device_type_concept_name", "device_source_concept_name",
    ),
    offset_timestamps=True,
)

MEASUREMENT = TableSpec(
    name="measurement",
    domain="Measurement",
    id_col="measurement_id",
    columns=_cols(
        "measurement_id bigint, person_id bigint, measurement_concept_id int, "
        "measurement_date date, measurement_datetime timestamp_ntz, measurement_time string, "
        "measurement_type_concept_id int, operator_concept_id int, value_as_number double, "
        "value_as_concept_id int, unit_concept_id int, range_low float, range_high float, "
        "provider_id bigint, visit_occurrence_id bigint, visit_detail_id bigint, "
        "measurement_source_value string, measurement_source_concept_id int, "
        "unit_source_value string, value_source_value string, " + _TAIL
    ),
    dedupe_keys=("measurement_id", "person_id", "provider_id", "measurement_date",
                 "measurement_datetime", "filename"),
    prefer=("visit_occurrence_id", "measurement_source_value"),
    vocab=VocabRule(kind="code", source_col="measurement_source_value",
                    concept_col="measurement_concept_id",
                    source_concept_col="measurement_source_concept_id", domain="Measurement"),
    required=("measurement_id", "person_id", "measurement_concept_id", "measurement_date",
              "measurement_type_concept_id"),
    publish_columns=(
        "measurement_id", "person_id", "measurement_concept_id", "measurement_date",
        "measurement_datetime", "measurement_time", "measurement_type_concept_id",
        "operator_concept_id", "value_as_number", "value_as_concept_id", "unit_concept_id",
        "range_high", "range_low", "provider_id", "visit_occurrence_id", "visit_detail_id",
        "measurement_source_value", "measurement_source_concept_id", "unit_source_value",
        "value_source_value", "data_partner_id",
    ),
)

OBSERVATION = TableSpec(
    name="observation",
    domain="Observation",
    id_col="observation_id",
    columns=_cols(
        "visit_detail_id bigint, visit_occurrence_id bigint, provider_id bigint, "
        "value_as_number double, person_id bigint, observation_id bigint, "
        "observation_concept_id int, observation_source_value string, "
        "observation_source_concept_id int, observation_date date, "
        "observation_datetime timestamp_ntz, observation_type_concept_id int, "
        "value_as_string string, value_as_concept_id int, qualifier_concept_id int, "
        "qualifier_source_value string, unit_concept_id int, unit_source_value string, " + _TAIL
    ),
    dedupe_keys=("observation_id", "person_id", "provider_id", "observation_date", "filename"),
    prefer=("visit_occurrence_id", "observation_datetime", "observation_source_value"),
    vocab=VocabRule(kind="code", source_col="observation_source_value",
                    concept_col="observation_concept_id",
                    source_concept_col="observation_source_concept_id", domain="Observation"),
    required=("observation_id", "person_id", "observation_concept_id", "observation_date",
              "observation_type_concept_id"),
    publish_columns=(
        "observation_id", "person_id", "observation_concept_id", "observation_date",
        "observation_datetime", "observation_type_concept_id", "value_as_string",
        "value_as_number", "value_as_concept_id", "qualifier_concept_id", "unit_concept_id",
        "provider_id", "visit_occurrence_id", "visit_detail_id", "observation_source_value",
        "observation_source_concept_id", "unit_source_value", "qualifier_source_value",
        "data_partner_id",
    ),
)

PROCEDURE_OCCURRENCE = TableSpec(
    name="procedure_occurrence",
    domain="Procedure",
    id_col="procedure_occurrence_id",
    columns=_cols(
        "visit_detail_id bigint, procedure_source_concept_id int, procedure_concept_id int, "
        "visit_occurrence_id bigint, person_id bigint, procedure_occurrence_id bigint, "
        "provider_id bigint, modifier_concept_id int, procedure_date date, "
        "procedure_datetime timestamp_ntz, procedure_type_concept_id int, quantity int, "
        "procedure_source_value string, modifier_source_value string, " + _TAIL
    ),
    dedupe_keys=("procedure_occurrence_id", "person_id", "provider_id", "procedure_date",
                 "procedure_datetime", "procedure_source_value", "filename"),
    prefer=("visit_occurrence_id",),
    vocab=VocabRule(kind="code", source_col="procedure_source_value",
                    concept_col="procedure_concept_id",
                    source_concept_col="procedure_source_concept_id", domain="Procedure"),
    required=("procedure_occurrence_id", "person_id", "procedure_concept_id", "procedure_date",
              "procedure_type_concept_id"),
    publish_columns=(
        "procedure_occurrence_id", "person_id", "procedure_concept_id", "procedure_date",
        "procedure_datetime", "procedure_type_concept_id", "modifier_concept_id", "quantity",
        "provider_id", "visit_occurrence_id", "visit_detail_id", "procedure_source_value",
        "procedure_source_concept_id", "modifier_source_value", "data_partner_id",
    ),
)

PROVIDER = TableSpec(
    name="provider",
    domain="Provider",
    id_col="provider_id",
    columns=_cols(
        "year_of_birth int, care_site_id bigint, provider_id bigint, provider_name string, "
        "npi string, dea string, specialty_concept_id int, gender_concept_id int, "
        "provider_source_value string, specialty_source_value string, "
        "specialty_source_concept_id int, gender_source_value string, "
        "gender_source_concept_id int, " + _TAIL
    ),
    required=("provider_id",),
    concept_names=(
        ("specialty_source_concept_id", "specialty_source_concept_name"),
        ("gender_source_concept_id", "gender_source_concept_name"),
        ("gender_concept_id", "gender_concept_name"),
        ("specialty_concept_id", "specialty_concept_name"),
    ),
    publish_columns=(
        "provider_id", "provider_name", "npi", "dea", "specialty_concept_id", "care_site_id",
        "year_of_birth", "gender_concept_id", "provider_source_value", "specialty_source_value",
        "specialty_source_concept_id", "gender_source_value", "gender_source_concept_id",
        "data_partner_id", "specialty_source_concept_name", "gender_source_concept_name",
        "gender_concept_name", "specialty_concept_name",
    ),
)

CARE_SITE = TableSpec(
    name="care_site",
    domain="Care_Site",
    id_col="care_site_id",
    columns=_cols(
        "location_id bigint, care_site_id bigint, care_site_name string, "
        "place_of_service_concept_id int, care_site_source_value string, "
        "place_of_service_source_value string, " + _TAIL
    ),
    exact_dedupe=True,
    vocab=VocabRule(kind="code", source_col="place_of_service_source_value",
                    concept_col="place_of_service_concept_id"),
    required=("care_site_id",),
    publish_columns=(
        "care_site_id", "care_site_name", "place_of_service_concept_id", "location_id",
        "care_site_source_value", "place_of_service_source_value", "data_partner_id",
    ),
)

LOCATION = TableSpec(
    name="location",
    domain="Location",
    id_col="location_id",
    columns=_cols(
        "location_id bigint, address_1 string, address_2 string, city string, state string, "
        "zip string, county string, location_source_value string, " + _TAIL
    ),
    exact_dedupe=True,
    required=("location_id",),
    publish_columns=(
        "location_id", "address_1", "address_2", "city", "state", "zip", "county",
        "location_source_value", "data_partner_id",
    ),
    upper_cols=("address_1", "address_2", "city", "state", "county"),
)

TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in (PERSON, VISIT_OCCURRENCE, CONDITION_OCCURRENCE, DRUG_EXPOSURE, DEVICE_EXPOSURE,
              MEASUREMENT, OBSERVATION, PROCEDURE_OCCURRENCE, PROVIDER, CARE_SITE, LOCATION)
}

BY_DOMAIN: dict[str, TableSpec] = {t.domain: t for t in TABLES.values()}

# Event domains: their source values are packed `code|system` and map through the code crosswalk.
EVENT_TABLES = ("condition_occurrence", "drug_exposure", "device_exposure", "measurement",
                "observation", "procedure_occurrence")


def spec(table: str) -> TableSpec:
    try:
        return TABLES[table]
    except KeyError:
        raise ValueError(f"unknown table {table!r}; expected one of {sorted(TABLES)}") from None
