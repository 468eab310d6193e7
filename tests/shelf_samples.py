"""Small invented books and fetch logs for the tests."""


def book(title, body, start="*** START OF X", end="*** END OF X", eol="\n"):
    """A plain-text book in the usual layout: header, start marker, body, end marker, footer."""
    lines = [] if title is None else [f"Title: {title}"]
    lines += [start, *body.split("\n"), end, "footer words"]
    return eol.join(lines) + eol


def fetch_log(spark, contents):
    """A fetch log with one current file per entry: ``[(path, content), ...]``."""
    rows = [(i + 1, path, f"2026-01-{i + 1:02d} 00:00:00", content) for i, (path, content) in enumerate(contents)]
    df = spark.createDataFrame(rows, "file_id long, path string, ts string, content string")
    return df.selectExpr("file_id", "path", "to_timestamp(ts) AS fetched_at", "content")
