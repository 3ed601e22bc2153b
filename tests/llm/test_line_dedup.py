from margin_engine.llm.line_dedup import drop_boilerplate_lines, spread_lines


def test_only_lines_of_many_sites_go(documents):
    footer, local = "All rights reserved here.", "Only on site zero"
    rows = [(i, f"story {i}\n{footer} \n\nend {i}" + f"\n{local}" * (i % 12 == 0), f"site{i % 12}") for i in range(60)]
    rows += [(100 + i, "mirrored article\nwith two lines", f"site{i}") for i in range(12)]
    found = {r.row.doc_id: r for r in drop_boilerplate_lines(documents(rows)).collect()}
    for doc_id, text, _ in rows:
        kept = [line for line in text.split("\n") if line.strip() != footer]
        assert found[doc_id].clean_text == "\n".join(kept)
        assert found[doc_id].n_removed == text.count(footer) and found[doc_id].n_lines == text.count("\n") + 1
        assert found[doc_id].row.text == text


def test_spread_is_exact_around_the_threshold(spark):
    rows = [(line, f"s{site}") for line in range(5, 40) for site in range(line)] * 2
    found = spread_lines(spark.createDataFrame(rows, "line long, site string"), 20)
    assert sorted(r.line for r in found.collect()) == list(range(20, 40))


def test_texts_with_copies_on_one_site_keep_their_other_sites(documents):
    rows = [(i + 100 * copy, f"story {i}\nShared footer", "a" if copy else f"site{i}") for i in range(12) for copy in (0, 1)]
    for row in drop_boilerplate_lines(documents(rows)).collect():
        assert row.clean_text == f"story {row.row.doc_id % 100}" and row.n_removed == 1


def test_a_line_needs_both_sites_and_texts(spark):
    rows = [(100 * s + t, f"s{i % s}", i % t) for s in (9, 10, 40) for t in (9, 10, 40) for i in range(s * t)]
    found = spread_lines(spark.createDataFrame(rows, "line long, site string, text_hash long"), 10)
    assert sorted(r.line for r in found.collect()) == [1010, 1040, 4010, 4040]


def test_odd_rows(odd_documents, no_documents):
    found = drop_boilerplate_lines(odd_documents, min_sites=1).collect()
    assert len(found) == 10
    by_id = {r.row.doc_id: r for r in found}
    assert by_id[1].clean_text is None and (by_id[1].n_lines, by_id[1].n_removed) == (0, 0)
    assert by_id[2].clean_text == "" and by_id[4].clean_text == ""
    assert drop_boilerplate_lines(no_documents).count() == 0


def test_tabs_and_carriage_returns_at_line_ends_do_not_count(documents):
    rows = [(i, f"story {i}\r\n \t\r\n\tShared footer" + "\r" * (i % 2), f"site{i}") for i in range(12)]
    for row in drop_boilerplate_lines(documents(rows)).collect():
        assert row.clean_text == f"story {row.row.doc_id}\r\n \t\r" and row.n_removed == 1
