"""Raw export lines scanned by Spark against a character-by-character Python
statement of the line rules, on generated lines."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from larder.sources import delimited

COLUMNS = ["code", "product_name", "brands", "fat_100g"]


def expected_fields(line):
    """Split one record line by the export rules."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            close = line.find('"', i + 1)
            if close == -1:
                fields.append(line[i + 1 :])
                break
            tab = line.find("\t", close + 1)
            rest = line[close + 1 :] if tab == -1 else line[close + 1 : tab]
            fields.append(line[i + 1 : close] + rest)
            if tab == -1:
                break
            i = tab + 1
        else:
            tab = line.find("\t", i)
            if tab == -1:
                fields.append(line[i:])
                break
            fields.append(line[i:tab])
            i = tab + 1
    return [f if f != "" else None for f in fields]


def expected_records(header, lines):
    names = header.split("\t")
    out = {}
    for no, line in enumerate(lines, start=2):
        if line.endswith("\r"):
            line = line[:-1]
        if line == "":
            continue
        fields = expected_fields(line)
        row = []
        for col in COLUMNS:
            pos = names.index(col) if col in names else -1
            row.append(fields[pos] if 0 <= pos < len(fields) else None)
        out[no] = tuple(row)
    return out


line_text = st.text(alphabet='ab "\t\r;', max_size=14)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(order=st.permutations(COLUMNS + ["extra"]), lines=st.lists(line_text, min_size=1, max_size=40))
def test_scan_matches_rules(spark, order, lines):
    header = "\t".join(order)
    rows = [("f.tsv", 1, header)] + [("f.tsv", i + 2, text) for i, text in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = {r.line_no: tuple(r[c] for c in COLUMNS) for r in delimited.scan_export_lines(df, COLUMNS).collect()}
    assert got == expected_records(header, lines)
