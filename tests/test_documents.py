"""Document splitting, per-file logs and record extraction, checked against a plain Python
parse of the same files."""

import os
import re
import xml.etree.ElementTree as ET

import pytest

from cdmspark.operators import documents
from cdmspark.sources.tables import read_table

RESULTS = {"2.16.840.1.113883.10.20.22.2.3.1", "2.16.840.1.113883.10.20.22.2.3"}
SPAN = re.compile(r"<ClinicalDocument.*?</ClinicalDocument>", re.S)


def local(tag):
    return tag.rsplit("}", 1)[-1]


def children(node, name):
    return [c for c in node if local(c.tag) == name]


def walk(nodes, *names):
    for name in names:
        nodes = [c for n in nodes for c in children(n, name)]
    return nodes


def brute_results(xml):
    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        return None
    out = []
    for section in walk([root], "component", "structuredBody", "component", "section"):
        if not {t.get("root") for t in children(section, "templateId")} & RESULTS:
            continue
        for obs in walk([section], "entry", "organizer", "component", "observation"):
            ids = [i for i in children(obs, "id") if i.get("nullFlavor") != "UNK"]
            code = children(obs, "code")
            value = children(obs, "value")
            out.append((
                ids[0].get("root") if ids else None, ids[0].get("extension") if ids else None,
                code[0].get("code") if code else None, code[0].get("codeSystem") if code else None,
                value[0].get("value") if value else None))
    return out


def listed_python(files):
    for path, size, content in files:
        if size > 0 and not path.rsplit("/", 1)[-1].startswith("_"):
            yield path, content


def python_files(spark, data_dir):
    rows = read_table(spark, data_dir, "ccda_files").select("path", "size", "content").collect()
    return [(r["path"], r["size"], bytes(r["content"])) for r in rows]


def test_wrapped_and_repeated_documents_split_in_order(spark):
    # Made-up file contents: wrapper text, two documents, no document, and invalid UTF-8.
    files = spark.createDataFrame([
        ("a.xml", 10, 1, bytearray(b"pre<ClinicalDocument>1</ClinicalDocument>mid\n"
                                   b"<ClinicalDocument x='y'>\n2</ClinicalDocument>post")),
        ("b.xml", 10, 1, bytearray(b"<ack/>")),
        ("c.xml", 10, 1, bytearray(b"<ClinicalDocument>\xff</ClinicalDocument>")),
        ("_d.xml", 10, 1, bytearray(b"<ClinicalDocument>3</ClinicalDocument>")),
    ], "path string, size bigint, modified bigint, content binary")
    got = [tuple(r) for r in documents.split_documents(files).orderBy("path", "doc_index").collect()]
    assert got == [("a.xml", 0, "<ClinicalDocument>1</ClinicalDocument>"),
                   ("a.xml", 1, "<ClinicalDocument x='y'>\n2</ClinicalDocument>")]


def brute_measurements(xml, roots):
    """(source value, value, unit, date) of every observation in sections with those roots."""
    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        return []
    out = []
    for section in walk([root], "component", "structuredBody", "component", "section"):
        if not {t.get("root") for t in children(section, "templateId")} & roots:
            continue
        for obs in walk([section], "entry", "organizer", "component", "observation"):
            code = (children(obs, "code") or [None])[0]
            value = (children(obs, "value") or [None])[0]
            time = (children(obs, "effectiveTime") or [None])[0]
            stamp = time.get("value") if time is not None else None
            if stamp is None and time is not None:
                low = children(time, "low")
                stamp = low[0].get("value") if low else None
            source = None
            if code is not None and code.get("code") is not None:
                source = "|".join(v for v in (code.get("code"), code.get("codeSystem")) if v is not None)
            date = (f"{stamp[:4]}-{stamp[4:6]}-{stamp[6:8]}"
                    if stamp and re.match(r"^\d{8}", stamp) else None)
            out.append((source, value.get("value") if value is not None else None,
                        value.get("unit") if value is not None else None, date))
    return out
