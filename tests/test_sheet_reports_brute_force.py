"""Sheet reports without reference SQL, checked against plain-Python versions."""

import re

import pyarrow.parquet as pq
import pytest

from ledgerline.plans import sheets
from tests.support import assert_same_bag, spark_rows

WANTED = [f"Column{k}" for k in range(1, 31)]
INT_TEXT = re.compile(r"^\s*[+-]?[0-9]+(_[0-9]+)*\s*$")


def _rows(base):
    table = pq.read_table(f"{base}/sheet_rows.parquet").to_pylist()
    return [r for r in table if r["sheet"] == "Sheet1"]


def _headers(rows):
    return {r["file"]: r["cells"] for r in rows if r["row_idx"] == 2}


def _clean(name):
    if name is None:
        return None
    out = re.sub("#|\n", " ", name)
    return out.replace("  ", " ").replace("  ", " ")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_header_audit_long(spark, request, which):
    base = request.getfixturevalue(which)
    expected = []
    for file, header in _headers(_rows(base)).items():
        cleaned = [_clean(h) for h in header]
        for i, (raw, clean) in enumerate(zip(header, cleaned)):
            wanted = clean in WANTED and clean not in cleaned[:i]
            expected.append((file, i, raw, clean, wanted))
    assert_same_bag(spark_rows(sheets.header_audit_long(spark, base)), expected)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sheet_quality_and_kind_profile(spark, request, which):
    base = request.getfixturevalue(which)
    rows = _rows(base)
    headers = _headers(rows)
    quality, profile = [], []
    for file, header in headers.items():
        data = sorted((r for r in rows if r["file"] == file and r["row_idx"] > 2), key=lambda r: r["row_idx"])
        blanks = [r["row_idx"] for r in data if all(c is None for c in r["cells"])]
        fb = blanks[0] if blanks else None
        kept = sum(1 for r in data if fb is None or r["row_idx"] <= fb + 1)
        cleaned = [_clean(h) for h in header]
        n = len(header)
        status = "missing" if n < 30 else "too_many" if n > 30 else "ok"
        quality.append((file, n, status, sum(h is None for h in header), sum(w not in cleaned for w in WANTED),
                        len(data), fb, kept))
        for w in WANTED:
            if w in header:
                pos = header.index(w)
                kinds = [r["kinds"][pos] for r in data]
                cells = [r["cells"][pos] for r in data]
                profile.append((file, w, *[sum(k == x for k in kinds) for x in ("number", "text", "boolean", "date")],
                                sum(c is None for c in cells)))
    assert_same_bag(spark_rows(sheets.sheet_quality_report(spark, base)), quality)
    assert_same_bag(spark_rows(sheets.column_kind_profile(spark, base)), profile)


def _canonical(text):
    digits = text.strip().replace("_", "")
    return str(int(digits))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_lookup_and_unmapped_report(spark, request, which):
    base = request.getfixturevalue(which)
    mapping = sorted(pq.read_table(f"{base}/code_map.parquet").to_pylist(), key=lambda r: r["row_idx"])
    first = {}
    for m in mapping:
        if m["key_kind"] == "number":
            try:
                tag = "n:" + str(int(float(m["key"]))) if float(m["key"]).is_integer() else None
            except ValueError:
                tag = None
            if m["key"] is not None and INT_TEXT.match(m["key"]):
                tag = "n:" + _canonical(m["key"])
        else:
            tag = "t:" + m["key"]
        if tag is not None and tag not in first:
            first[tag] = m
    rows = _rows(base)
    headers = _headers(rows)
    expected, per_file = [], {}
    for r in rows:
        if r["row_idx"] <= 2:
            continue
        header = headers.get(r["file"])
        pos = header.index("Column5") if header and "Column5" in header else None
        key = r["cells"][pos] if pos is not None and pos < len(r["cells"]) else None
        if key is None:
            mapped, status = None, "no_match"
        else:
            tag = "n:" + _canonical(key) if INT_TEXT.match(key) else "t:" + key
            m = first.get(tag)
            if m is None:
                mapped, status = None, "no_match"
            else:
                is_false = m["value_kind"] == "boolean" and m["value"] == "FALSE"
                try:
                    is_zero = m["value_kind"] == "number" and float(m["value"]) == 0
                except (TypeError, ValueError):
                    is_zero = False
                mapped, status = (key, "fallback") if (is_false or is_zero) else (m["value"], "matched")
            stats = per_file.setdefault(r["file"], {"matched": 0, "fallback": 0, "no_match": 0, "codes": set()})
            stats[status] += 1
            if status == "no_match":
                stats["codes"].add(key)
        expected.append((r["file"], r["row_idx"], key, mapped, status))
    assert_same_bag(spark_rows(sheets.lookup_with_fallback(spark, base)), expected)
    report = [(f, s["matched"], s["fallback"], s["no_match"], tuple(sorted(s["codes"])))
              for f, s in per_file.items()]
    assert_same_bag(spark_rows(sheets.unmapped_codes_report(spark, base)), report)
