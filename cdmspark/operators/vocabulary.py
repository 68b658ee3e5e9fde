"""Stage 2: source codes to standard concepts with the crosswalks.

Three crosswalks exist:

* code crosswalk ``src_vocab_code_system, src_code -> source_concept_id, target_domain_id,
  target_concept_id`` for event codes packed ``code|system`` (care sites too);
* value-set crosswalk ``codeSystem, src_cd -> target_concept_id`` (text) for the person's gender,
  race and ethnicity, matched as bare codes within one code system each;
* visit crosswalk, the same shape, for visit codes packed ``system|code``.

Every match is an equi-join, and Spark broadcasts a lookup side when its size allows.  Matching is
exact: case and white space matter.  One-to-many codes multiply rows by design.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.casting import to_integral, to_strict_integral
from ..functions.codes import split_packed
from ..tables import EVENT_TABLES, TABLES, TableSpec
from .eav import field_of_domain, record_fields

_CODE = "_code"
_SYSTEM = "_system"


def concept_text(col: str = "target_concept_id"):
    """A crosswalk's concept id written as text, read as an integer (white space ignored)."""
    return to_strict_integral(F.col(col), "int")


def map_codes(df: DataFrame, code_xwalk: DataFrame, spec: TableSpec) -> DataFrame:
    """Overwrite a table's concept ids from its packed ``code|system`` source value.

    With a target domain in the rule, only crosswalk rows of that domain match and rows without
    a match are dropped; the source concept id is overwritten too.  Without one (care sites),
    every row is kept and an unmatched row gets a null concept.
    """
    rule = spec.vocab
    code, system = split_packed(rule.source_col)
    keyed = df.withColumn(_CODE, code).withColumn(_SYSTEM, system)
    xw = code_xwalk
    if rule.domain is not None:
        xw = xw.where(F.col("target_domain_id") == F.lit(rule.domain))
    lookup = xw.select(
        F.col("src_code").alias(_CODE),
        F.col("src_vocab_code_system").alias(_SYSTEM),
        F.col("source_concept_id").alias("_source_concept"),
        F.col("target_concept_id").alias("_target_concept"),
    )
    how = "inner" if rule.domain is not None else "left"
    joined = keyed.join(lookup, [_CODE, _SYSTEM], how)
    replaced = {rule.concept_col: F.col("_target_concept")}
    if rule.source_concept_col and rule.domain is not None:
        replaced[rule.source_concept_col] = F.col("_source_concept")
    return joined.select(
        *[replaced.get(c, F.col(c)).cast(spec.type_of(c)).alias(c) for c in spec.names]
    )


def map_visit_codes(df: DataFrame, visit_xwalk: DataFrame, spec: TableSpec) -> DataFrame:
    """Overwrite the visit concept from ``system|code`` source values; all rows kept."""
    rule = spec.vocab
    system, code = split_packed(rule.source_col)
    keyed = df.withColumn(_SYSTEM, system).withColumn(_CODE, code)
    lookup = visit_xwalk.select(
        F.col("codeSystem").alias(_SYSTEM),
        F.col("src_cd").alias(_CODE),
        concept_text().alias("_target_concept"),
    )
    joined = keyed.join(lookup, [_SYSTEM, _CODE], "left")
    return joined.select(
        *[(F.col("_target_concept") if c == rule.concept_col else F.col(c)).alias(c)
          for c in spec.names]
    )


def map_value_sets(df: DataFrame, valueset_xwalk: DataFrame, spec: TableSpec) -> DataFrame:
    """Overwrite each value-set concept from its bare source code within one code system.

    All rows are kept; a null or unknown code gives a null concept, and several matching rows
    multiply the row.
    """
    lookup_all = valueset_xwalk.select("codeSystem", "src_cd", concept_text().alias("_concept"))
    out = df
    renamed = {}
    for i, (source_col, system, target_col) in enumerate(spec.vocab.valuesets):
        code_col, concept_col = f"_vs_code{i}", f"_vs_concept{i}"
        lookup = lookup_all.where(F.col("codeSystem") == F.lit(system)).select(
            F.col("src_cd").alias(code_col), F.col("_concept").alias(concept_col)
        )
        out = out.join(lookup, F.col(source_col) == F.col(code_col), "left").drop(code_col)
        renamed[target_col] = concept_col
    return out.select(
        *[(F.col(renamed[c]) if c in renamed else F.col(c)).alias(c) for c in spec.names]
    )


def map_table(df: DataFrame, spec: TableSpec, crosswalks: dict[str, DataFrame]) -> DataFrame:
    """Apply the table's stage-2 rule; tables without one pass through unchanged."""
    rule = spec.vocab
    if rule is None:
        return df
    if rule.kind == "code":
        return map_codes(df, crosswalks["code"], spec)
    if rule.kind == "visit":
        return map_visit_codes(df, crosswalks["visit"], spec)
    if rule.kind == "valueset":
        return map_value_sets(df, crosswalks["valueset"], spec)
    raise ValueError(f"unknown vocabulary rule {rule.kind!r}")


def crosswalk_index(code_xwalk: DataFrame, valueset_xwalk: DataFrame,
                    visit_xwalk: DataFrame) -> DataFrame:
    """Candidate concept lists per crosswalk kind, code system and code.

    One element per crosswalk row, repeats kept, sorted ascending with nulls first.  The lists
    hold one code's targets, a handful in any vocabulary.
    """
    element = "struct<source_concept_id:int,target_domain_id:string,target_concept_id:int>"
    code = code_xwalk.select(
        F.lit("code").alias("kind"),
        F.col("src_vocab_code_system").alias("system"),
        F.col("src_code").alias("code"),
        F.struct(
            F.col("source_concept_id").cast("int").alias("source_concept_id"),
            F.col("target_domain_id"),
            F.col("target_concept_id").cast("int").alias("target_concept_id"),
        ).alias("candidate"),
    )

    def coded_values(df: DataFrame, kind: str) -> DataFrame:
        return df.select(
            F.lit(kind).alias("kind"),
            F.col("codeSystem").alias("system"),
            F.col("src_cd").alias("code"),
            F.struct(
                F.lit(None).cast("int").alias("source_concept_id"),
                F.col("target_domain_id"),
                concept_text().alias("target_concept_id"),
            ).alias("candidate"),
        )

    rows = code.unionByName(coded_values(valueset_xwalk, "valueset")).unionByName(
        coded_values(visit_xwalk, "visit")
    )
    return rows.groupBy("kind", "system", "code").agg(
        F.sort_array(F.collect_list("candidate")).cast(f"array<{element}>").alias("candidates")
    )


def event_source_fields() -> dict[str, str]:
    """Event domain to the field holding its packed source code."""
    return {TABLES[t].domain: TABLES[t].vocab.source_col for t in EVENT_TABLES}


def event_records(eav: DataFrame) -> DataFrame:
    """One row per event record: domain, key and its source value split into code and system."""
    fields = event_source_fields()
    events = eav.where(F.col("domain_name").isin(list(fields)))
    recs = record_fields(events, {"source_value": field_of_domain(fields)})
    code, system = split_packed("source_value")
    return recs.select("domain_name", "key_value", "source_value",
                       code.alias(_CODE), system.alias(_SYSTEM))


def resolve_concepts(records: DataFrame, code_xwalk: DataFrame) -> DataFrame:
    """The lowest target concept of each record's code in the record's own domain, or null.

    The crosswalk is first reduced to one row per system, code and domain, so records are
    never multiplied.
    """
    best = code_xwalk.groupBy(
        F.col("src_vocab_code_system").alias(_SYSTEM),
        F.col("src_code").alias(_CODE),
        F.col("target_domain_id").alias("domain_name"),
    ).agg(F.min("target_concept_id").cast("int").alias("concept_id"))
    return records.join(best,
                        [_SYSTEM, _CODE, "domain_name"], "left")


def unmapped_codes(records: DataFrame, code_xwalk: DataFrame) -> DataFrame:
    """Source values that cannot map to their record's own domain, with a reason and the number
    of records.

    Records are counted per domain and value first; the reason depends only on the value, so the
    crosswalk lookups then touch one row per distinct value.
    """
    counted = records.groupBy("domain_name", "source_value", _CODE, _SYSTEM).agg(
        F.count(F.lit(1)).cast("bigint").alias("records"))
    keys = code_xwalk.select(
        F.col("src_vocab_code_system").alias(_SYSTEM), F.col("src_code").alias(_CODE)
    ).distinct().withColumn("_known", F.lit(True))
    in_domain = code_xwalk.select(
        F.col("src_vocab_code_system").alias(_SYSTEM), F.col("src_code").alias(_CODE),
        F.col("target_domain_id").alias("domain_name"),
    ).distinct().withColumn("_in_domain", F.lit(True))
    looked = counted.join(keys, [_SYSTEM, _CODE],
                          "left").join(in_domain,
                                       [_SYSTEM, _CODE, "domain_name"], "left")
    reason = (
        F.when(F.col("source_value").isNull(), F.lit("no_value"))
        .when(F.col(_SYSTEM).isNull(), F.lit("no_system"))
        .when(F.col("_known").isNull(), F.lit("unknown_code"))
        .when(F.col("_in_domain").isNull(), F.lit("other_domain"))
    )
    return looked.select("domain_name", "source_value", reason.alias("reason"), "records").where(
        F.col("reason").isNotNull())


def coverage_by_partner(eav: DataFrame, code_xwalk: DataFrame) -> DataFrame:
    """Share of event records whose code maps in their own domain, per partner and domain."""
    fields = event_source_fields()
    events = eav.where(F.col("domain_name").isin(list(fields)))
    recs = record_fields(events, {"source_value": field_of_domain(fields),
                                  "partner": F.lit("data_partner_id")})
    code, system = split_packed("source_value")
    keyed = recs.select("domain_name", "key_value", "source_value", "partner",
                        code.alias(_CODE), system.alias(_SYSTEM))
    return resolve_concepts(keyed, code_xwalk).groupBy(
        to_integral(F.col("partner"), "int").alias("data_partner_id"), "domain_name"
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count("concept_id").cast("bigint").alias("mapped"),
    ).withColumn("share", F.col("mapped").cast("double") / F.col("records").cast("double"))
