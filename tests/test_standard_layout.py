"""Records of standard-layout documents, by hand for one document and against a plain Python parse."""

import datetime as dt
import os
import re
import xml.etree.ElementTree as ET
from collections import Counter

import pytest

from cdmspark.operators import documents, standard_layout as layout
from cdmspark.plans import standard_jobs
from cdmspark.sources.tables import read_table

NS = "{urn:hl7-org:v3}"
BODY = f"{NS}component/{NS}structuredBody/{NS}component/{NS}section"

# A made-up document: padded and empty address lines, two effective times, missing codes and ends.
DOCUMENT = """<ClinicalDocument xmlns="urn:hl7-org:v3"><recordTarget><patientRole>
<addr><streetAddressLine> 1 Elm St </streetAddressLine><streetAddressLine/><streetAddressLine>Floor  2</streetAddressLine>
<streetAddressLine>Room 3</streetAddressLine><city>Oslo</city></addr><addr><city> </city></addr></patientRole></recordTarget>
<component><structuredBody><component><section><templateId root="2.16.840.1.113883.10.20.22.2.5"/>
<templateId root="2.16.840.1.113883.10.20.22.2.5.1"/><entry><act><entryRelationship><observation>
<templateId root="2.16.840.1.113883.10.20.22.4.4"/><effectiveTime value="20200105"><low value="20209999"/></effectiveTime>
<value code="A1" codeSystem="9.9"/></observation></entryRelationship><entryRelationship><observation>
<templateId root="1.2.3"/><value code="PRIORITY"/></observation></entryRelationship><entryRelationship><observation>
<templateId root="2.16.840.1.113883.10.20.22.4.4"/><effectiveTime><low value="202002031200-0500"/><high value="20200301"/>
</effectiveTime><value nullFlavor="UNK"/></observation></entryRelationship></act></entry></section></component>
<component><section><templateId root="2.16.840.1.113883.10.20.22.2.1.1"/><entry><substanceAdministration>
<effectiveTime><period value="8"/></effectiveTime><effectiveTime><low value="20200401"/><high nullFlavor="NI"/></effectiveTime>
<consumable><manufacturedProduct><manufacturedMaterial><code code="D1" codeSystem="9.8"/></manufacturedMaterial>
</manufacturedProduct></consumable><entryRelationship><supply><effectiveTime value="20200402"/><quantity value="30.5"/><product>
<manufacturedProduct><manufacturedMaterial><code code="D2"/></manufacturedMaterial></manufacturedProduct></product></supply>
</entryRelationship></substanceAdministration></entry></section></component></structuredBody></component></ClinicalDocument>"""


@pytest.fixture()
def docs(spark):
    foreign = DOCUMENT.replace("urn:hl7-org:v3", "urn:other")
    return spark.createDataFrame(
        [("a", 0, DOCUMENT), ("b", 0, foreign), ("c", 0, DOCUMENT[:900]), ("d", 0, DOCUMENT)],
        "path string, doc_index int, xml string")


@pytest.fixture()
def codes(spark):
    return spark.createDataFrame(
        [("9.9", "A1", "Condition", 7), ("9.9", "A1", "Condition", 5), ("9.9", "A1", "Drug", 1), ("9.8", "D1", "Drug", 8)],
        "src_vocab_code_system string, src_code string, target_domain_id string, target_concept_id int")


def test_conditions_by_hand(docs, codes):
    rows = layout.problem_conditions(docs, codes).where("path = 'a'").orderBy("ordinal").collect()
    assert [tuple(r)[2:] for r in rows] == [
        (0, "A1|9.9", 5, dt.date(2020, 1, 5), None),
        (1, None, None, dt.date(2020, 2, 3), dt.date(2020, 3, 1)),
    ]


def test_exposures_by_hand(docs, codes):
    rows = layout.medication_exposures(docs, codes).where("path = 'a'").orderBy("cfg_name").collect()
    first, second = dt.date(2020, 4, 1), dt.date(2020, 4, 2)
    assert [tuple(r)[2:] for r in rows] == [
        (layout.ACTIVITY, 0, "D1|9.8", 8, first, first, None),
        (layout.DISPENSE, 0, "D2", None, second, second, 30.5),
    ]


def test_addresses_by_hand(docs):
    rows = layout.patient_locations(docs).collect()
    assert [tuple(r)[1:] for r in rows] == [("1 Elm St", "Floor  2 Room 3", "Oslo", None, None, 2)]


def parsed_documents(spark, folder):
    for row in documents.split_documents(read_table(spark, folder, "ccda_standard")).collect():
        try:
            yield row["path"], row["doc_index"], ET.fromstring(row["xml"])
        except ET.ParseError:
            continue


def day(text):
    try:
        return dt.datetime.strptime(re.match(r"\d{8}", text or "")[0], "%Y%m%d").date()
    except (TypeError, ValueError):
        return None


def value(node, path):
    found = None if node is None else node.find(path)
    return None if found is None else found.get("value")


def packed(code):
    if code is None or code.get("code") is None:
        return None
    return "|".join(v for v in (code.get("code"), code.get("codeSystem")) if v is not None)


def sections(root, templates):
    return [s for s in root.findall(BODY) if {t.get("root") for t in s.findall(f"{NS}templateId")} & set(templates)]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_against_python_parse(spark, size):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    conditions, drugs, places = [], [], Counter()
    for path, index, root in parsed_documents(spark, folder):
        found = [o for s in sections(root, layout.PROBLEM_SECTIONS)
                 for o in s.findall(f"{NS}entry/{NS}act/{NS}entryRelationship/{NS}observation")
                 if layout.PROBLEM_OBSERVATION in {t.get("root") for t in o.findall(f"{NS}templateId")}]
        for n, o in enumerate(found):
            time = o.find(f"{NS}effectiveTime")
            start = day(value(time, f"{NS}low")) or day(None if time is None else time.get("value"))
            conditions.append((path, index, n, packed(o.find(f"{NS}value")), start, day(value(time, f"{NS}high"))))
        given = [a for s in sections(root, layout.MEDICATION_SECTIONS) for a in s.findall(f"{NS}entry/{NS}substanceAdministration")]
        supplied = [s for a in given for s in a.findall(f"{NS}entryRelationship/{NS}supply")]
        for name, holder, items in ((layout.ACTIVITY, "consumable", given), (layout.DISPENSE, "product", supplied)):
            for n, item in enumerate(items):
                code = item.find(f"{NS}{holder}/{NS}manufacturedProduct/{NS}manufacturedMaterial/{NS}code")
                time = next((t for t in item.findall(f"{NS}effectiveTime") if t.get("value") is not None
                             or t.find(f"{NS}low") is not None or t.find(f"{NS}high") is not None), None)
                start = day(value(time, f"{NS}low")) or day(None if time is None else time.get("value"))
                drugs.append((path, index, name, n, packed(code), start, day(value(time, f"{NS}high")) or start))
        held = set()
        for a in root.findall(f"{NS}recordTarget/{NS}patientRole/{NS}addr"):
            texts = {k: [t for e in a.findall(NS + k) if (t := (e.text or "").strip(" \t\r\n"))]
                     for k in ("streetAddressLine", "city", "state", "postalCode")}
            lines = texts.pop("streetAddressLine")
            held.add((lines[0] if lines else None, " ".join(lines[1:]) or None, *(t[0] if t else None for t in texts.values())))
        places.update(h for h in held if any(h))

    got = standard_jobs.conditions_from_problem_lists(spark, folder).drop("condition_concept_id").collect()
    assert Counter(map(tuple, got)) == Counter(conditions)
    got = standard_jobs.drug_exposures_from_medications(spark, folder).drop("drug_concept_id", "quantity").collect()
    assert Counter(map(tuple, got)) == Counter(drugs)
    got = standard_jobs.locations_from_addresses(spark, folder).collect()
    assert {tuple(r)[1:6]: r["documents"] for r in got} == dict(places)
    assert len({r["location_id"] for r in got}) == len(got)
