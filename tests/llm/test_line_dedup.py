from tomesim.llm.line_dedup import drop_boilerplate_lines


def test_lines_of_many_pages_of_one_site_go(spark):
    pages = [(i, "a", f"Menu\nstory {i}\n\n  Menu\r\nshared") for i in range(8)] + [(i, "a", f"story {i}\nshared") for i in range(8, 20)]
    pages += [(i, "b", f"Menu\nother {i}") for i in range(20, 23)] + [(i, "b", f"other {i}") for i in range(23, 60)]
    pages += [(60, None, "Menu\nx"), (61, "a", None), (62, "a", ""), (1, "a", "Menu\nstory 1\n\n  Menu\r\nshared")]
    docs = spark.createDataFrame([(*p, 7) for p in pages], "doc_id long, source string, text string, lines int")
    got = drop_boilerplate_lines(docs, ratio=0.3, min_texts=4, count_col="n")
    assert got.columns == [*docs.columns, "n"] and got.where("lines = 7").count() == len(pages)

    def expected(host, text):
        gone = {"Menu", "shared"} if host == "a" else set()
        return text if text is None else "\n".join(x for x in text.split("\n") if x.strip() not in gone)

    assert sorted(((r.doc_id, r.text) for r in got.collect()), key=str) == sorted(((i, expected(h, t)) for i, h, t in pages), key=str)
    assert drop_boilerplate_lines(docs.limit(0)).collect() == []
    assert {r.text for r in drop_boilerplate_lines(docs, ratio=0.3, min_texts=100).collect()} == {p[2] for p in pages}


def test_notices_of_small_sites_go_but_copies_of_one_page_stay(spark):
    pages = [(i, "small", f"notice\nstory {i}") for i in range(9)] + [(i, "copies", "one page\ncopied") for i in range(9, 29)]
    got = drop_boilerplate_lines(spark.createDataFrame(pages, "doc_id long, source string, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == {i: t.removeprefix("notice\n") for i, _, t in pages}
