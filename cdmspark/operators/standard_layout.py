"""Records from documents that place codes, dates and addresses where the C-CDA standard does.

The standard keeps a diagnosis in the ``value`` of a problem observation and a drug in its
``manufacturedMaterial``.  Each function takes documents as :func:`.documents.split_documents`
gives them and reads only the elements it needs.  Documents that are malformed or not in the
``urn:hl7-org:v3`` namespace give no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.casting import to_date, to_fractional
from ..functions.codes import hash_id, split_packed
from .documents import CORRUPT, XML_OPTIONS
from .vocabulary import resolve_concepts
from .xml_paths import S, attrs, element, first, hl7_date, sections_with, texts, walk

PROBLEM_SECTIONS = ("2.16.840.1.113883.10.20.22.2.5", "2.16.840.1.113883.10.20.22.2.5.1")
PROBLEM_OBSERVATION = "2.16.840.1.113883.10.20.22.4.4"
MEDICATION_SECTIONS = ("2.16.840.1.113883.10.20.22.2.1", "2.16.840.1.113883.10.20.22.2.1.1")
ACTIVITY, DISPENSE = "Medication_medication_activity", "Medication_medication_dispense"

#: The root element's start tag, where it puts the document in the clinical namespace.
_CLINICAL_ROOT = r"""^<ClinicalDocument\s(?:[^>]*\s)?xmlns\s*=\s*["']urn:hl7-org:v3["']"""

_CODED = attrs("code", "codeSystem")
_TIMES = attrs("value", low=attrs("value", "nullFlavor"), high=attrs("value", "nullFlavor"))
_ADDRESS_COLUMNS = ("address_1", "address_2", "city", "state", "zip")


def _parsed(docs: DataFrame, **children: T.DataType) -> DataFrame:
    """``path, doc_index, doc`` with the given children of the root; ``doc`` is null for unusable documents."""
    fields = [T.StructField(name, kind) for name, kind in children.items()]
    doc = F.from_xml("xml", T.StructType([*fields, T.StructField(CORRUPT, S)]), XML_OPTIONS)
    parsed = docs.select("path", "doc_index", F.col("xml").rlike(_CLINICAL_ROOT).alias("clinical"), doc.alias("doc"))
    usable = F.col("clinical") & F.col("doc")[CORRUPT].isNull()
    return parsed.select("path", "doc_index", F.when(usable, F.col("doc")).alias("doc"))


def _body(entry: T.DataType) -> T.DataType:
    section = element(templateId=attrs("root"), entry=entry)
    return element(structuredBody=element(component=element(section=section)))


def _packed(code: Column) -> Column:
    """``code|system``, the code alone without a system, null without a code."""
    system = F.coalesce(F.concat(F.lit("|"), code["_codeSystem"]), F.lit(""))
    return F.concat(code["_code"], system)


def _day(value: Column) -> Column:
    """The day at the start of an HL7 time, null if there is no valid one."""
    return to_date(hl7_date(value))


def _day_of(times: Column, edge: str) -> Column:
    return _day(first(first(times)[edge])["_value"])


def _with_concept(records: DataFrame, code_xwalk: DataFrame, domain: str, source: str, concept: str) -> DataFrame:
    """Adds the lowest concept of the packed source code in the domain, as for stored event records."""
    code, system = split_packed(source)
    keyed = records.select("*", F.lit(domain).alias("domain_name"), code.alias("_code"), system.alias("_system"))
    return resolve_concepts(keyed, code_xwalk).withColumnRenamed("concept_id", concept)


def problem_conditions(docs: DataFrame, code_xwalk: DataFrame) -> DataFrame:
    """Condition records from problem lists: diagnosis, its standard concept, start and end date.

    The start is the low end of the effective time, else its single value; without a high end the
    condition has no end date.  Records of a document are numbered in document order.
    """
    observation = element(templateId=attrs("root"), effectiveTime=_TIMES, value=_CODED)
    entry = element(act=element(entryRelationship=element(observation=observation)))
    found = walk(sections_with(F.col("doc"), PROBLEM_SECTIONS), "entry", "act", "entryRelationship", "observation")
    problems = F.filter(found, lambda o: F.exists(o["templateId"], lambda t: t["_root"] == PROBLEM_OBSERVATION))
    times = F.col("o.effectiveTime")
    records = _parsed(docs, component=_body(entry)).select(
        "path", "doc_index", F.posexplode(problems).alias("ordinal", "o")
    ).select(
        "path", "doc_index", "ordinal",
        _packed(first(F.col("o.value"))).alias("condition_source_value"),
        F.coalesce(_day_of(times, "low"), _day(first(times)["_value"])).alias("condition_start_date"),
        _day_of(times, "high").alias("condition_end_date"),
    )
    return _with_concept(records, code_xwalk, "Condition", "condition_source_value", "condition_concept_id").select(
        "path", "doc_index", "ordinal", "condition_source_value", "condition_concept_id",
        "condition_start_date", "condition_end_date")


def medication_exposures(docs: DataFrame, code_xwalk: DataFrame) -> DataFrame:
    """Drug records from medication activities and the dispenses within them.

    A medication may have several effective times, of which some only tell how often it is taken;
    the first that holds a moment or a range counts.  Without a high end a record ends on its start
    date, as published drug records need an end.  Records are numbered per document and kind.
    """
    product = element(manufacturedProduct=element(manufacturedMaterial=element(code=_CODED)))
    shared = dict(effectiveTime=_TIMES, quantity=attrs("value"))
    activity = element(consumable=product, entryRelationship=element(supply=element(product=product, **shared)), **shared)

    def record(holder: str):
        def build(item: Column) -> Column:
            code = first(walk(item[holder], "manufacturedProduct", "manufacturedMaterial", "code"))
            dated = F.filter(item["effectiveTime"], lambda t: F.coalesce(t["_value"].isNotNull(), F.lit(False))
                             | t["low"].isNotNull() | t["high"].isNotNull())
            return F.struct(_packed(code).alias("source"), dated.alias("times"),
                            first(item["quantity"])["_value"].alias("quantity"))
        return build

    activities = walk(sections_with(F.col("doc"), MEDICATION_SECTIONS), "entry", "substanceAdministration")
    dispenses = walk(activities, "entryRelationship", "supply")
    kinds = F.array(
        F.struct(F.lit(ACTIVITY).alias("cfg_name"), F.transform(activities, record("consumable")).alias("items")),
        F.struct(F.lit(DISPENSE).alias("cfg_name"), F.transform(dispenses, record("product")).alias("items")),
    )
    start = F.coalesce(_day_of(F.col("r.times"), "low"), _day(first(F.col("r.times"))["_value"]))
    records = (
        _parsed(docs, component=_body(element(substanceAdministration=activity)))
        .select("path", "doc_index", F.explode(kinds).alias("kind"))
        .select("path", "doc_index", "kind.cfg_name", F.posexplode("kind.items").alias("ordinal", "r"))
        .select(
            "path", "doc_index", "cfg_name", "ordinal",
            F.col("r.source").alias("drug_source_value"),
            start.alias("drug_exposure_start_date"),
            F.coalesce(_day_of(F.col("r.times"), "high"), start).alias("drug_exposure_end_date"),
            to_fractional("r.quantity", "float").alias("quantity"),
        )
    )
    return _with_concept(records, code_xwalk, "Drug", "drug_source_value", "drug_concept_id").select(
        "path", "doc_index", "cfg_name", "ordinal", "drug_source_value", "drug_concept_id",
        "drug_exposure_start_date", "drug_exposure_end_date", "quantity")


def patient_locations(docs: DataFrame) -> DataFrame:
    """Every distinct patient address, with all its street lines, an id and the documents that hold it.

    Lines after the first are joined by a space.  Surrounding white space is dropped and empty text
    counts as absent; an address with nothing left gives no row.  The id depends on the address alone.
    """
    address = element(streetAddressLine=texts(), city=texts(), state=texts(), postalCode=texts())

    def filled(values: Column) -> Column:
        trimmed = F.transform(values, lambda v: F.regexp_replace(v, r"^[ \t\r\n]+|[ \t\r\n]+$", ""))
        return F.filter(trimmed, lambda v: v != "")

    def columns(a: Column) -> Column:
        lines = filled(a["streetAddressLine"])
        further = F.when(F.size(lines) > 1, F.array_join(F.slice(lines, 2, F.greatest(F.size(lines), F.lit(1))), " "))
        values = first(lines), further, *(first(filled(a[c])) for c in ("city", "state", "postalCode"))
        return F.struct(*[v.alias(c) for v, c in zip(values, _ADDRESS_COLUMNS, strict=True)])

    found = F.transform(walk(F.col("doc.recordTarget"), "patientRole", "addr"), columns)
    held = (
        _parsed(docs, recordTarget=element(patientRole=element(addr=address)))
        .select(F.explode(F.array_distinct(found)).alias("address")).select("address.*")
        .where(F.coalesce(*_ADDRESS_COLUMNS).isNotNull())
    )
    counted = held.groupBy(*_ADDRESS_COLUMNS).agg(F.count("*").alias("documents"))
    return counted.select(hash_id(list(_ADDRESS_COLUMNS)).alias("location_id"), *_ADDRESS_COLUMNS, "documents")
