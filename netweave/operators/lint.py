"""Line-level YAML lint of a corpus of files, without exploding lines first.

Each file's text becomes an array of lines; each rule is a predicate over a line
and its immediate neighbours (``get`` on the array), so a file's findings are
computed inside its row and only the findings are exploded. A run of blank
lines is reported once, at its last line.

Rules (all ``error`` except ``document-start``):
``trailing-spaces``, ``line-length`` (over 80 code points unless the line is one
unbreakable word after its indentation and an optional ``# `` or ``- ``),
``empty-lines`` (more than 2 blank lines in a row, or any blank line at the start
or end), ``new-line-at-end-of-file``, ``document-start`` (first content line is
not ``---``; warning) and ``syntax`` (not valid YAML; line 0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netweave.functions.yamldoc import well_formed_yaml
from netweave.sources.intent import spread

MAX_LINE_LENGTH = 80
MAX_BLANK_RUN = 2
FINDING_TYPE = "array<struct<line:int,rule:string,level:string>>"


def _finding(line: Column, rule: str, level: str = "error") -> Column:
    return F.struct(line.cast("int").alias("line"), F.lit(rule).alias("rule"), F.lit(level).alias("level"))


def file_lines(text: Column) -> Column:
    """Lines split at LF with a CR before LF dropped; a final LF ends the last line."""
    norm = F.regexp_replace(text, "\r\n", "\n")
    parts = F.split(norm, "\n", -1)
    return F.when(norm == "", F.array().cast("array<string>")).when(
        norm.endswith("\n"), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def lint_findings(text: Column, syntax_ok: Column) -> Column:
    lines = file_lines(text)
    n = F.size(lines)
    first_nonblank = F.array_position(F.transform(lines, lambda l: l != ""), True)
    first_content = F.array_position(
        F.transform(lines, lambda l: ~((F.trim(F.regexp_replace(l, "\t", " ")) == "") | l.rlike(r"^[ \t]*#"))), True)

    def per_line(line: Column, i0: Column) -> Column:
        i = i0 + 1
        prev1, prev2, nxt = F.get(lines, i0 - 1), F.get(lines, i0 - 2), F.get(lines, i0 + 1)
        unbreakable = ~F.regexp_replace(line, r"^[ \t]*(?:# |- )?", "").contains(" ")
        run_end = (line == "") & (nxt.isNull() | (nxt != ""))
        long_run = F.coalesce((prev1 == "") & (prev2 == ""), F.lit(False))
        at_start = (first_nonblank == 0) | (i < first_nonblank)
        return F.filter(F.array(
            F.when(line.rlike(r"[ \t]$"), _finding(i, "trailing-spaces")),
            F.when((F.length(line) > MAX_LINE_LENGTH) & ~unbreakable, _finding(i, "line-length")),
            F.when(run_end & (long_run | at_start | (i == n)), _finding(i, "empty-lines")),
        ), lambda x: x.isNotNull())

    head = F.get(lines, first_content - 1)
    is_doc_start = (F.rtrim(head) == "---") | head.startswith("--- ")
    whole = F.array(
        F.when((F.length(text) > 0) & ~text.endswith("\n"), _finding(n, "new-line-at-end-of-file")),
        F.when((first_content > 0) & ~is_doc_start, _finding(first_content, "document-start", "warning")),
        F.when(~syntax_ok, _finding(F.lit(0), "syntax")),
    )
    findings = F.concat(F.flatten(F.transform(lines, per_line)), F.filter(whole, lambda x: x.isNotNull()))
    return F.when(text.isNull(), F.array(_finding(F.lit(0), "syntax"))).otherwise(findings).cast(FINDING_TYPE)


def lint_documents(files: DataFrame) -> DataFrame:
    """(path, text) rows → one row per (path, line, rule) with its level."""
    parsed = spread(files, "path").withColumn("_valid", well_formed_yaml(F.col("text")))
    return (parsed.select("path", F.explode(lint_findings(F.col("text"), F.col("_valid"))).alias("f"))
            .select("path", "f.line", "f.rule", "f.level"))


def lint_exit_code(findings: DataFrame) -> DataFrame:
    """One row: exit_code 1 if any error-level finding, else 0."""
    return findings.agg(F.max(F.when(F.col("level") == "error", 1).otherwise(0)).alias("x")).select(
        F.coalesce("x", F.lit(0)).cast("int").alias("exit_code"))
