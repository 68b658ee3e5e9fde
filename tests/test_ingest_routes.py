"""The two conversion routes agree: documents straight to tables, and documents through EAV
rows and stage 0."""

import os


def test_record_ids_match_a_python_digest(spark, data_root):
    import hashlib

    from cdmspark.plans.file_jobs import hash_record_ids

    rows = hash_record_ids(spark, os.path.join(data_root, "odd")).collect()
    assert rows
    for r in rows:
        values = [r["id_root"], r["id_extension"], r["code"], r["code_system"], r["value"]]
        enc = "".join("N;" if v is None else f"{len(v)}:{v};" for v in values)
        assert r["record_id"] == int(hashlib.sha256(enc.encode()).hexdigest()[:15], 16)
