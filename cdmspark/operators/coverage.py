"""Which kinds of document entries the mappings extract, and which they leave."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .documents import CORRUPT, XML_OPTIONS
from .element_paths import NAMESPACE, Step, children, literal, parse_path, reached, variable
from .path_mappings import PathMapping, document_shape

_TO_ENTRY = ("component", "structuredBody", "component", "section", "entry")
#: The name, without its prefix, of the first element in a text; comments and instructions are passed over.
_FIRST_ELEMENT = r"(?s)^(?:[^<]|<!--.*?-->|<\?.*?\?>)*<(?:[^\s<>/:]+:)?([^\s<>/:]+)"

#: An element and its index among its equals, both as SQL.
_Place = tuple[str, str]


def _below(start: str, names: tuple[str, ...], build: Callable[[list[_Place]], str]) -> str:
    """One value for each element that a chain of names leads to, whatever its namespace, in document order."""

    def level(element: str, rest: tuple[str, ...], lineage: list[_Place]) -> str:
        e, i, a = variable(), variable(), variable()
        here = [*lineage, (e, i)]
        if len(rest) == 1:
            return f"transform({element}.`{rest[0]}`, ({e}, {i}) -> {build(here)})"
        inner = f"transform({element}.`{rest[0]}`, ({e}, {i}) -> {level(e, rest[1:], here)})"
        return f"flatten(filter({inner}, {a} -> {a} IS NOT NULL))"

    return level(start, names, [])


def _extracted(mappings: list[PathMapping], lineage: list[_Place]) -> str:
    """Whether any mapping has a record at or below an entry, the last of the lineage."""
    found = []
    for mapping in mappings:
        steps = parse_path(mapping.root).steps
        above, below = steps[: len(_TO_ENTRY)], steps[len(_TO_ENTRY) :]
        if tuple(s.name for s in above) == _TO_ENTRY:
            conditions = [test(e, i) for step, (e, i) in zip(above, lineage, strict=True) for test in step.tests]
            if below:
                conditions.append(f"coalesce(size({reached(lineage[-1][0], below)}) > 0, false)")
            found.append(" AND ".join(f"({c})" for c in conditions) or "true")
    return " OR ".join(f"({f})" for f in found) or "false"


def entry_coverage(docs: DataFrame, mappings: list[PathMapping]) -> DataFrame:
    """Kinds of entries: ``section_template, element, entries, missed_entries, missed_documents``.

    A kind is the smallest template of the entry's section and the name of the entry's first element; both may be
    null.  An entry is missed if no mapping has a record in it.  Documents that are malformed or of another
    namespace have no entries.
    """

    def described(lineage: list[_Place]) -> str:
        section, t = lineage[3][0], variable()
        clinical = " AND ".join(f"coalesce({e}.`_xmlns`, {literal(NAMESPACE)}) = {literal(NAMESPACE)}" for e, _ in lineage)
        template = f"array_min(transform({children(section, Step('templateId'))}, {t} -> {t}.`_root`))"
        return (
            f"named_struct('clinical', {clinical}, 'section_template', {template},"
            f" 'extracted', coalesce({_extracted(mappings, lineage)}, false))"
        )

    shape = document_shape([*mappings, PathMapping("entries", "", "component/structuredBody/component/section/entry", ())])
    shape.add(parse_path("component/structuredBody/component/section/templateId").steps, ["_root"])
    parsed = T.StructType([*shape.struct().fields, T.StructField(CORRUPT, T.StringType())])
    # An element that the schema has as text keeps its whole content, whose first element is otherwise unknown.
    as_text: T.DataType = T.StringType()
    for name in reversed(_TO_ENTRY):
        as_text = T.StructType([T.StructField(name, T.ArrayType(as_text))])
    read = docs.select(
        "path", "doc_index", F.from_xml("xml", parsed, XML_OPTIONS).alias("doc"), F.from_xml("xml", as_text, XML_OPTIONS).alias("content")
    ).where(F.col(f"doc.{CORRUPT}").isNull() & (F.col("doc._xmlns") == NAMESPACE))
    entries = F.arrays_zip(
        F.expr(_below("doc", _TO_ENTRY, described)).alias("entry"),
        F.expr(_below("content", _TO_ENTRY, lambda lineage: lineage[-1][0])).alias("content"),
    )
    found = read.select("path", "doc_index", F.inline(entries)).where("entry.clinical").select(
        "path", "doc_index", "entry.section_template", "entry.extracted",
        F.nullif(F.regexp_extract("content", _FIRST_ELEMENT, 1), F.lit("")).alias("element"),
    )
    missed = F.when(~F.col("extracted"), 1).otherwise(0)
    by_document = found.groupBy("section_template", "element", "path", "doc_index").agg(F.count("*").alias("entries"), F.sum(missed).alias("missed"))
    return by_document.groupBy("section_template", "element").agg(
        F.sum("entries").alias("entries"), F.sum("missed").alias("missed_entries"), F.count_if(F.col("missed") > 0).alias("missed_documents")
    )
