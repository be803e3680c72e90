"""Parsers for the raw text exports: edge files, count (tally) files and adjacency files.

Each input is a table of ``(file_name, line_no, line)`` rows, one per delivered
line. Every parser classifies each line exactly once as a parsed row, a skipped
line (blank or header) or a quarantined line with a short reason, so the three
outputs always account for every input line. Classification is a handful of
regular expressions evaluated inside whole-stage code generation; nothing runs
in Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from followgraph.functions.parsing import (
    is_blank,
    strip_bom_and_cr,
    to_id,
    trim_blanks,
)

EDGE_HEADER = "follower,followee"

EDGE = "edge"
SKIPPED = "skipped"
QUARANTINED = "quarantined"


# ---------------------------------------------------------------- edge files

def classify_edge_lines(lines: DataFrame) -> DataFrame:
    """Annotate edge-file lines with ``kind``, ``follower``, ``followee`` and ``reason``.

    After dropping one leading U+FEFF and one trailing CR, a line is skipped
    when blank or equal to the header, an edge when it is two ASCII-digit runs
    joined by one comma with both values within 64 bits, and quarantined
    otherwise.
    """
    text = strip_bom_and_cr(F.col("line"))
    shaped = F.regexp_like(text, F.lit("^[0-9]+,[0-9]+\\z"))
    a = to_id(F.regexp_extract(text, "^([0-9]+),([0-9]+)\\z", 1))
    b = to_id(F.regexp_extract(text, "^([0-9]+),([0-9]+)\\z", 2))
    skipped = is_blank(text) | (text == F.lit(EDGE_HEADER))
    fields = F.size(F.split(text, ",", -1))
    reason = (
        F.when(shaped, F.lit("id beyond 64 bits"))
        .when(F.length(text) > 200, F.lit("junk line"))
        .when(fields == 1, F.lit("missing field"))
        .when(fields > 2, F.lit("extra field"))
        .otherwise(F.lit("not two ascii decimal ids"))
    )
    kind = (
        F.when(skipped, F.lit(SKIPPED))
        .when(shaped & a.isNotNull() & b.isNotNull(), F.lit(EDGE))
        .otherwise(F.lit(QUARANTINED))
    )
    return (
        lines.withColumn("kind", kind)
        .withColumn("follower", F.when(F.col("kind") == EDGE, a))
        .withColumn("followee", F.when(F.col("kind") == EDGE, b))
        .withColumn("reason", F.when(F.col("kind") == QUARANTINED, reason))
    )


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, follower, followee)``, one row per edge line."""
    return (
        classify_edge_lines(lines)
        .where(F.col("kind") == EDGE)
        .select("file_name", "line_no", "follower", "followee")
    )


def quarantined_edge_lines(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, line, reason)`` for every rejected line, text as stored."""
    return (
        classify_edge_lines(lines)
        .where(F.col("kind") == QUARANTINED)
        .select("file_name", "line_no", "line", "reason")
    )


def edge_file_report(lines: DataFrame) -> DataFrame:
    """Per file: ``lines``, ``edges``, ``skipped`` and ``quarantined`` counts."""
    return (
        classify_edge_lines(lines)
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("kind") == EDGE).alias("edges"),
            F.count_if(F.col("kind") == SKIPPED).alias("skipped"),
            F.count_if(F.col("kind") == QUARANTINED).alias("quarantined"),
        )
    )


class MalformedLineError(ValueError):
    """Raised by the strict reader when an edge file holds a malformed line."""


def read_edges_strict(lines: DataFrame) -> DataFrame:
    """Every edge ``(follower, followee)`` when all lines are valid; raise otherwise.

    Validation is one distributed pass that fetches at most one offending line;
    the edges are returned only after it found none.
    """
    bad = (
        classify_edge_lines(lines)
        .where(F.col("kind") == QUARANTINED)
        .select("file_name", "line_no", "line", "reason")
        .limit(1)
        .collect()
    )
    if bad:
        r = bad[0]
        raise MalformedLineError(
            f"malformed edge line {r.file_name}:{r.line_no} ({r.reason}): {r.line[:80]!r}"
        )
    return parse_edge_lines(lines).select("follower", "followee")


# ---------------------------------------------------------------- tally files

_TALLY = "^([0-9]+)[ \\t]+([0-9]+(\\.[0-9]+)?)\\z"


def classify_tally_lines(lines: DataFrame) -> DataFrame:
    """Annotate count-file lines with ``kind``, ``id``, ``value`` and ``reason``.

    A line is trimmed of spaces, tabs and CR at both ends; blank lines are
    skipped; a valid line is an id within 64 bits and a count of digits with an
    optional decimal part, separated by spaces or tabs.
    """
    text = trim_blanks(F.col("line"))
    shaped = F.regexp_like(text, F.lit(_TALLY))
    ident = to_id(F.regexp_extract(text, _TALLY, 1))
    value = F.regexp_extract(text, _TALLY, 2).try_cast("double")
    fields = F.size(F.split(text, "[ \\t]+", -1))
    reason = (
        F.when(shaped, F.lit("id beyond 64 bits"))
        .when(fields == 1, F.lit("missing count"))
        .when(fields > 2, F.lit("extra field"))
        .otherwise(F.lit("not an id and a count"))
    )
    kind = (
        F.when(text == F.lit(""), F.lit(SKIPPED))
        .when(shaped & ident.isNotNull(), F.lit(EDGE))
        .otherwise(F.lit(QUARANTINED))
    )
    return (
        lines.withColumn("kind", kind)
        .withColumn("id", F.when(F.col("kind") == EDGE, ident))
        .withColumn("value", F.when(F.col("kind") == EDGE, value))
        .withColumn("reason", F.when(F.col("kind") == QUARANTINED, reason))
    )


def parse_tally_lines(lines: DataFrame) -> DataFrame:
    """``(file_name, line_no, id, value)``, one row per valid count line."""
    return (
        classify_tally_lines(lines)
        .where(F.col("kind") == EDGE)
        .select("file_name", "line_no", "id", "value")
    )


def quarantined_tally_lines(lines: DataFrame) -> DataFrame:
    return (
        classify_tally_lines(lines)
        .where(F.col("kind") == QUARANTINED)
        .select("file_name", "line_no", "line", "reason")
    )


# ---------------------------------------------------------------- adjacency files

# Character classes only: a grouped repetition such as ``(,[0-9]+)*`` recurses
# once per item in Java's regex engine and overflows the stack on long lists.
_ADJ = "^[0-9]+\\t[0-9](?:[0-9,]*[0-9])?\\z"


def classify_adjacency_lines(lines: DataFrame) -> DataFrame:
    """Annotate adjacency lines with ``kind``, ``id``, ``ids`` and ``reason``.

    Valid: a vertex of ASCII digits, a tab, and one or more ASCII-digit ids
    joined by single commas, all within 64 bits. A vertex alone, or followed by
    a tab and nothing, is skipped. Everything else is quarantined.
    """
    text = F.col("line")
    shaped = F.regexp_like(text, F.lit(_ADJ)) & (F.instr(text, ",,") == 0)
    parts = F.split(text, "\t", 2)
    vertex = to_id(parts.getItem(0))
    ids = F.transform(F.split(parts.getItem(1), ","), lambda x: to_id(x))
    in_range = vertex.isNotNull() & ~F.exists(ids, lambda x: x.isNull())
    skipped = F.regexp_like(text, F.lit("^[0-9]+\\t?\\z"))
    reason = (
        F.when(shaped, F.lit("id beyond 64 bits"))
        .when(~F.regexp_like(text, F.lit("^[0-9]+\\t")), F.lit("no tab after the vertex"))
        .otherwise(F.lit("bad neighbour list"))
    )
    kind = (
        F.when(skipped, F.lit(SKIPPED))
        .when(shaped & in_range, F.lit(EDGE))
        .otherwise(F.lit(QUARANTINED))
    )
    return (
        lines.withColumn("kind", kind)
        .withColumn("id", F.when(F.col("kind") == EDGE, vertex))
        .withColumn("ids", F.when(F.col("kind") == EDGE, ids))
        .withColumn("reason", F.when(F.col("kind") == QUARANTINED, reason))
    )


def adjacency_edges(lines: DataFrame) -> DataFrame:
    """``(src, dst)``: one edge per listed position of every valid adjacency line."""
    return (
        classify_adjacency_lines(lines)
        .where(F.col("kind") == EDGE)
        .select(F.col("id").alias("src"), F.explode("ids").alias("dst"))
    )


def parse_adjacency_lines(lines: DataFrame) -> DataFrame:
    """``(id, neighbors)``: all ids of a vertex's valid lines, ascending, repeats kept."""
    from followgraph.operators.adjacency import adjacency_list

    return adjacency_list(adjacency_edges(lines))


def quarantined_adjacency_lines(lines: DataFrame) -> DataFrame:
    return (
        classify_adjacency_lines(lines)
        .where(F.col("kind") == QUARANTINED)
        .select("file_name", "line_no", "line", "reason")
    )


# Reference SQL (DuckDB dialect) for the line rules; the tests compare with it.
_EDGE_TEXT = "regexp_replace(regexp_replace(line, '^\\x{FEFF}', ''), '\\r$', '')"
_EDGE_OK = (
    f"regexp_full_match({_EDGE_TEXT}, '[0-9]+,[0-9]+') "
    f"AND TRY_CAST(split_part({_EDGE_TEXT}, ',', 1) AS BIGINT) IS NOT NULL "
    f"AND TRY_CAST(split_part({_EDGE_TEXT}, ',', 2) AS BIGINT) IS NOT NULL"
)
_EDGE_SKIP = f"(regexp_full_match({_EDGE_TEXT}, '[ \\t]*') OR {_EDGE_TEXT} = 'follower,followee')"

INGEST_EDGE_LINES_SQL = f"""
SELECT file_name, line_no, CAST(split_part({_EDGE_TEXT}, ',', 1) AS BIGINT) AS follower,
       CAST(split_part({_EDGE_TEXT}, ',', 2) AS BIGINT) AS followee
FROM follow_lines WHERE NOT {_EDGE_SKIP} AND {_EDGE_OK}
"""

EDGE_FILE_VALIDATION_REPORT_SQL = f"""
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE NOT {_EDGE_SKIP} AND {_EDGE_OK}) AS edges,
       count(*) FILTER (WHERE {_EDGE_SKIP}) AS skipped,
       count(*) FILTER (WHERE NOT {_EDGE_SKIP} AND NOT ({_EDGE_OK})) AS quarantined
FROM follow_lines GROUP BY file_name
"""

FOLLOWER_COUNT_FROM_FILES_SQL = f"""
SELECT followee AS id, count(*) AS followers FROM ({INGEST_EDGE_LINES_SQL}) GROUP BY followee
"""

_TALLY_TEXT = "regexp_replace(line, '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g')"
_TALLY_OK = (
    f"regexp_full_match({_TALLY_TEXT}, '[0-9]+[ \\t]+[0-9]+(\\.[0-9]+)?') "
    f"AND TRY_CAST(regexp_extract({_TALLY_TEXT}, '^([0-9]+)', 1) AS BIGINT) IS NOT NULL"
)

INGEST_TALLY_LINES_SQL = f"""
SELECT file_name, line_no, CAST(regexp_extract({_TALLY_TEXT}, '^([0-9]+)', 1) AS BIGINT) AS id,
       CAST(regexp_extract({_TALLY_TEXT}, '([0-9]+(\\.[0-9]+)?)$', 1) AS DOUBLE) AS value
FROM tally_lines WHERE {_TALLY_OK}
"""

MAX_FOLLOWERS_JOB_SQL = f"SELECT max(value) AS max_followers FROM ({INGEST_TALLY_LINES_SQL})"

_ADJ_OK = (
    "regexp_full_match(line, '[0-9]+\\t[0-9]+(,[0-9]+)*') "
    "AND TRY_CAST(split_part(line, chr(9), 1) AS BIGINT) IS NOT NULL "
    "AND list_bool_and(list_transform(string_split(split_part(line, chr(9), 2), ','), "
    "lambda x: TRY_CAST(x AS BIGINT) IS NOT NULL))"
)

ADJACENCY_EDGES_SQL = f"""
SELECT CAST(split_part(line, chr(9), 1) AS BIGINT) AS src,
       CAST(unnest(string_split(split_part(line, chr(9), 2), ',')) AS BIGINT) AS dst
FROM adjacency_lines WHERE {_ADJ_OK}
"""

INGEST_ADJACENCY_LINES_SQL = f"""
SELECT src AS id, list_sort(list(dst)) AS neighbors FROM ({ADJACENCY_EDGES_SQL}) GROUP BY src
"""

RECONCILE_TALLY_COUNTS_SQL = f"""
WITH t AS (SELECT id, max(value) AS tally FROM ({INGEST_TALLY_LINES_SQL}) GROUP BY id),
     c AS (SELECT followee AS id, count(*) AS current FROM follows WHERE followee IS NOT NULL GROUP BY followee)
SELECT coalesce(t.id, c.id) AS id, tally, current,
       coalesce(CAST(current AS DOUBLE), 0) - coalesce(tally, 0) AS difference
FROM t FULL OUTER JOIN c ON t.id = c.id
"""
