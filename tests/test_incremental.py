"""Incremental ingest: batch choice, recovery, reset, append-only, and the draining stream."""

import os
import tempfile

import pytest

FILES = "path string, size bigint, modified bigint, content binary"


def made_up_files(spark, n, start=0):
    # Made-up deliveries: tiny documents, one per file.
    rows = []
    for i in range(start, start + n):
        body = (f'<ClinicalDocument xmlns="urn:hl7-org:v3"><recordTarget><patientRole>'
                f'<id root="r" extension="p{i}"/></patientRole></recordTarget></ClinicalDocument>')
        rows.append((f"in/f{i:03d}.xml", len(body), 1000 + i, bytearray(body.encode())))
    return spark.createDataFrame(rows, FILES)


def paths(df):
    return sorted(r["path"] for r in df.collect())


def test_folder_reader_lists_like_the_file_table(spark):
    from cdmspark.sources.files import listing, read_folder

    root = tempfile.mkdtemp(prefix="run-")
    rows = made_up_files(spark, 3).collect()
    for r in rows + [dict(path="in/_hidden.xml", content=b"x", modified=5), dict(path="in/empty.xml", content=b"", modified=5)]:
        r = r if isinstance(r, dict) else r.asDict()
        target = os.path.join(root, r["path"])
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as f:
            f.write(bytes(r["content"]))
        os.utime(target, ns=(r["modified"] * 10**6, r["modified"] * 10**6))
    got = sorted(tuple(r) for r in listing(read_folder(spark, root)).collect())
    assert got == sorted((r["path"], r["size"], r["modified"]) for r in rows)
    contents = {r["path"]: bytes(r["content"]) for r in read_folder(spark, root, glob="*.xml").collect()}
    assert contents == {r["path"]: bytes(r["content"]) for r in rows}
