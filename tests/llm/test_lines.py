from sensorcast.llm.lines import remove_repeated_lines

NOTICE, RARE = "All rights reserved here.", "Seen on two sites only."


def test_lines_on_many_sites_stay_once(spark):
    rows = [(i, f"own text of {i}\n  {NOTICE}\nshort\n" + (RARE if i in (4, 5) else ""), f"s{i}", "x") for i in range(3, 9)]
    rows += [(20, f"{NOTICE}\n{NOTICE}", "s3", ""), (21, None, "s1", None), (22, "", None, None), (None, NOTICE, None, None)]
    rows += [(i, "many lines on one site", "s1", "") for i in range(30, 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, line string")
    found = {r.doc_id: r for r in remove_repeated_lines(docs, min_sites=6).collect()}
    assert len(found) == len(rows)
    assert found[3].text == rows[0][1] and found[3].lines_removed == 0
    assert found[4].text == f"own text of 4\nshort\n{RARE}" and found[4].lines_removed == 1
    assert found[20].text == "" and found[20].lines_removed == 2
    assert found[21].text is None and found[22].text == "" and found[None].text == ""
    assert all(found[i].text == "many lines on one site" for i in range(30, 40))


def test_threshold_is_exact(spark):
    rows = [(100 * n + i, f"a line on {n} sites", f"s{i}") for n in (9, 10, 11, 40) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    left = {(r.doc_id // 100, r.text != "") for r in remove_repeated_lines(docs, min_sites=10).collect() if r.doc_id % 100}
    assert left == {(9, True), (10, False), (11, False), (40, False)}
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_line_ends_and_tabs_do_not_tell_lines_apart(spark):
    ends = ["", "\r", "\t", " \t\r"]
    rows = [(i, f"own text of {i}\n\t{NOTICE}{ends[i % 4]}\nlast", f"s{i}") for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    assert found == {i: f"own text of {i}\nlast" if i else rows[0][1] for i in range(8)}


def test_short_lines_need_a_wider_spread(spark):
    rows = [(i, "Home\n}\n\n" + ("Yes." if i < 15 else "") + f"\nown text of {i}", f"s{i}") for i in range(16)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    assert found == {i: text.removeprefix("Home\n") if i else text for i, text, _ in rows}
