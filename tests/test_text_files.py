"""A folder of plain-text files gives the same shelf as a fetch log with the same contents."""

from tomesim.plans.shelf import Shelf
from tomesim.sources.shelf import read_corpus, read_text_files

from shelf_samples import book, fetch_log

# Made-up books with every line ending, a book without a title and one with two books inside.
FILES = {
    "one.txt": book("The Lantern Keeper", "a lantern\nburns 1905 well-known", eol="\n"),
    "two.txt": book("Moor Fog", "fog over the moor\n\nfog", eol="\r\n"),
    "sub/three.txt": book(None, "no title here", eol="\r"),
    "sub/four.txt": book("First", "alpha beta") + book("Second", "beta gamma"),
}


def _write(folder):
    for name, text in FILES.items():
        target = folder / name
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(text.encode("utf-8"))


def test_files_are_read_whole_and_verbatim(spark, tmp_path):
    _write(tmp_path)
    got = {r["path"].rsplit(str(tmp_path), 1)[1].lstrip("/"): r["content"] for r in read_text_files(spark, str(tmp_path)).collect()}
    assert got == FILES


def test_lines_keep_file_order(spark, tmp_path):
    _write(tmp_path)
    lines = read_corpus(spark, str(tmp_path)).where("path LIKE '%two.txt'").orderBy("line_no").collect()
    assert [r["line"] for r in lines] == FILES["two.txt"].split("\r\n")[:-1]


def test_folder_counts_equal_fetch_log_counts(spark, tmp_path):
    _write(tmp_path)
    from_files = Shelf.from_text_files(spark, str(tmp_path)).counts()
    from_log = Shelf(spark, fetch_log(spark, list(FILES.items()))).counts()
    assert sorted(map(tuple, from_files.collect())) == sorted(map(tuple, from_log.collect()))
    assert {r["doc_id"] for r in from_files.collect()} == {"thelanternkeeper", "moorfog", "UNKNOWN", "first", "second"}
