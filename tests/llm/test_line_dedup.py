from collections import defaultdict

from cartlens.llm.line_dedup import drop_shared_lines

BLANK = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(BLANK))


def expected(rows):
    holders = defaultdict(set)
    for r in rows:
        for line in (r[1] or "").split("\n"):
            holders[key(line)].add(r[0])
    out = {}
    for r in rows:
        lines = (r[1] or "").split("\n")
        stay = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or r[0] == max(holders[key(x)])]
        out[r[0]] = (len(lines), len(lines) - len(stay), "\n".join(stay))
    return out


def test_shared_lines(spark, rows):
    footer = "All rights reserved by the shop"
    texts = [f"first {i}\n  {footer.upper()}\t\nlast\n{footer}" for i in range(5)] + [
        footer, "short line\nshort line", "short line", "short line", f"{footer}\r\n\n", "Élan " * 5, "élan " * 5]
    made = [*rows, *[(1000 + i, t, "en", "s1", 0) for i, t in enumerate(texts)]]
    found = drop_shared_lines(spark.createDataFrame(made, "doc_id long, text string, lang string, source string, n long"))
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in found.collect()} == expected(made)


def test_odd_tables(odd_docs, no_docs):
    found = drop_shared_lines(odd_docs)
    assert sorted(found.columns) == sorted({*odd_docs.columns, "n_dropped"}) and found.count() == odd_docs.count()
    assert drop_shared_lines(no_docs).count() == 0
