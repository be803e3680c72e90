"""Seeded random lines classified by Spark and by the rules written in plain Python.

The lines are made up for the test from digits, separators, white space, a
byte-order mark, full-width and Arabic-Indic digits, signs and letters.
"""

import random
import re

from followgraph.sources import lines

MAX_ID = 9223372036854775807
PIECES = ["0", "1", "7", "42", "007", "9223372036854775807", "9223372036854775808", "12345678901234567890",
          ",", ",", " ", "\t", "\r", "﻿", "１２", "٣", "+", "-", "x", "n/a", "，", ""]


def make_lines(seed, n=400):
    rng = random.Random(seed)
    out = ["follower,followee", "﻿follower,followee", "", "  \t", "1,2\r", "1,2\r\r", "﻿3,4"]
    for _ in range(n):
        out.append("".join(rng.choice(PIECES) for _ in range(rng.randint(1, 5))))
    return out


def python_kind(line):
    text = line[1:] if line.startswith("﻿") else line
    text = text[:-1] if text.endswith("\r") else text
    if re.fullmatch(r"[ \t]*", text) or text == "follower,followee":
        return "skipped"
    m = re.fullmatch(r"([0-9]+),([0-9]+)", text, flags=re.ASCII)
    if m and int(m.group(1)) <= MAX_ID and int(m.group(2)) <= MAX_ID:
        return "edge"
    return "quarantined"


def test_edge_line_rules_match_plain_python(spark):
    raw = make_lines(11)
    df = spark.createDataFrame(
        [("f", i + 1, t) for i, t in enumerate(raw)], "file_name string, line_no bigint, line string"
    )
    got = {r.line_no: (r.kind, r.follower, r.followee) for r in lines.classify_edge_lines(df).collect()}
    for i, t in enumerate(raw):
        kind = python_kind(t)
        assert got[i + 1][0] == kind, (t, got[i + 1], kind)
        if kind == "edge":
            text = t.lstrip("﻿").rstrip("\r")
            a, b = text.split(",")
            assert got[i + 1][1:] == (int(a), int(b))
