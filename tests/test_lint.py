from netweave.operators.lint import lint_documents, lint_exit_code


def test_lint_rules(spark):
    # Made-up files, one per rule.
    files = [
        ("clean.yml", "---\na: 1\n"),
        ("nostart.yml", "a: 1\n"),
        ("trailing.yml", "---\na: 1 \n"),
        ("long.yml", "---\na: " + "word " * 20 + "\n# " + "x" * 90 + "\n"),
        ("blank.yml", "\n---\na: 1\n\n\n\nb: 2\n\n"),
        ("noeol.yml", "---\na: 1"),
        ("crlf.yml", "---\r\na: 1\r\n"),
        ("bad.yml", "---\na: [1\n"),
        ("null.yml", None),
        ("empty.yml", ""),
    ]
    df = spark.createDataFrame(files, "path string, text string")
    got = {(r["path"], r["line"], r["rule"], r["level"]) for r in lint_documents(df).collect()}
    assert got == {
        ("nostart.yml", 1, "document-start", "warning"),
        ("trailing.yml", 2, "trailing-spaces", "error"),
        ("long.yml", 2, "line-length", "error"),
        ("long.yml", 2, "trailing-spaces", "error"),
        ("blank.yml", 1, "empty-lines", "error"),
        ("blank.yml", 6, "empty-lines", "error"),
        ("blank.yml", 8, "empty-lines", "error"),
        ("noeol.yml", 2, "new-line-at-end-of-file", "error"),
        ("bad.yml", 0, "syntax", "error"),
        ("null.yml", 0, "syntax", "error"),
    }
    assert lint_exit_code(lint_documents(df)).first()["exit_code"] == 1
    assert lint_exit_code(lint_documents(df.filter("path = 'clean.yml'"))).first()["exit_code"] == 0
