"""Splitting landed JSON arrays into their elements."""

import json
import os

from coverlake.sources.landing import load_status, read_documents

BAD = ["truncated {\"id\": 1, [\"", 5, None, [1, [{"id": 3}, "]"], "a,b"], {"no": "id"}, {"id": None}, "}],\\\"{"]


def test_a_bad_element_costs_no_other(spark, scratch):
    """Made-up files: every bad element stands first, in the middle and last among good documents."""
    good = [{"id": i, "notes": text, "fees": [[], [1, {"a": {}}]]} for i, text in enumerate(['say "x, y" \\', "]}", "é\n,{", ""])]
    expected = {}
    for i, bad in enumerate(BAD):
        for place in (0, 2, 4):
            elements = [*good[:place], bad, *good[place:]]
            name = f"{i}_{place}.json"
            with open(os.path.join(scratch, name), "w", encoding="utf-8-sig" if i % 2 else "utf-8") as file:
                file.write(json.dumps(elements, indent=i or None, ensure_ascii=bool(i % 3)) + "\n" * i)
            status = "missing id" if isinstance(bad, dict) else "not an object"
            expected |= {(name, n): ("loaded", str(e["id"])) if e is not bad else (status, None) for n, e in enumerate(elements, 1)}
    for name, text in {"nan.json": '[{"id": 8, "rate": NaN},{"id": NaN}]', "one.json": '{"id": 9, "a": [1, 2]}', "none.json": " [ ] ", "cut.json": '[{"id": 10}, {"id": 11, "a": ['}.items():
        with open(os.path.join(scratch, name), "w") as file:
            file.write(text)
    expected |= {("nan.json", 1): ("loaded", "8"), ("nan.json", 2): ("missing id", None), ("one.json", 1): ("loaded", "9"),
                 ("cut.json", 1): ("loaded", "10"), ("cut.json", 2): ("not an object", None)}
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for most in (size, "64"):  # files that are read in one part, and in many
        spark.conf.set("spark.sql.files.maxPartitionBytes", most)
        rows = load_status(read_documents(spark, scratch)).collect()
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        assert {(os.path.basename(r.file_name), r.element_no): (r.status, r.document_id) for r in rows} == expected
        assert len(rows) == len(expected)
