import random
from collections import Counter
from itertools import permutations

from cartlens.llm import filter_audit as A

WORDS = ["sea", "See", "ä", "mat", "of", "and", "on", "sing", "tree", "Über"]


def made_up_rows():
    rng = random.Random(8)
    rows = []
    for i in range(150):
        words = [rng.choice(WORDS) + (str(j) if rng.random() < 0.6 else "") for j in range(rng.choice([3, 49, 50, 80]))]
        text = rng.choice([" ", "\n"]).join(words) + rng.choice(["", "", " #"])
        rows.append((i, f"s{i % 2}", text.upper() if rng.random() < 0.2 else text))
    rows += [(200, "s0", None), (201, "s0", ""), (202, None, rows[0][2]), (203, "", rows[0][2]), (204, "s1", rows[0][2])]
    return rows


def slow_failures(rows):
    found = []
    for doc_id, _, text in rows:
        text = text or ""
        words = text.split()
        capitals = sum("A" <= c <= "Z" for c in text)
        fails = (len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * capitals > 5 * len(text),
                 any(c in "#$%&*|" for c in text), any(i < doc_id and (t or "") == text for i, _, t in rows))
        found.append("".join(f for f, x in zip("ABCDE", fails) if x))
    return found


def test_failures_and_audit_equal_filters_applied_one_by_one(spark):
    rows = made_up_rows()
    failed = slow_failures(rows)
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(3)
    assert {r.doc_id: r.failed for r in A.filter_failures(docs).collect()} == {r[0]: f for r, f in zip(rows, failed)}
    assert {f for x in failed for f in x} == set("ABCDE")

    made = [(r[1] or "", f, r[0] % 3 == 0, r[0] % 5 == 0 or None) for r, f in zip(rows, failed)]
    found = {r[:3]: tuple(r)[3:] for r in
             A.audit_orders(spark.createDataFrame(made, "part string, failed string, good boolean, toxic boolean")).collect()}
    expected, shapley = {}, Counter()
    for part in {m[0] for m in made}:
        for order in map("".join, permutations("ABCDE")):
            left = [m for m in made if m[0] == part]
            for step, f in enumerate(order, 1):
                gone = [m for m in left if f in m[1]]
                left = [m for m in left if f not in m[1]]
                everyone = [m for m in made if m[0] == part]
                shapley[part, f] += len(gone)
                expected[part, order, step] = (
                    len(left), len(gone), sum(f in m[1] for m in everyone) - len(gone), sum(m[1] == f for m in everyone),
                    sum(m[2] for m in gone), sum(bool(m[3]) for m in gone))
    assert found == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}


def test_words_with_one_hash_get_codes_of_their_own(spark):
    docs = spark.createDataFrame([("a b a",), (None,), ("c d",)], "text string").repartition(2)
    same = lambda w: 7 if w in (b"a", b"b") else w[0]
    clashing = A.clashing_words(docs, same)
    assert set(clashing) == {b"a", b"b"} and A.clashing_words(docs) == {}
    matrix = A.TermMatrix.of([b"a b a", None, b"c d"], clashing, same)
    assert len(set(matrix.codes)) == 4
    assert matrix.row_sums().tolist() == [3, 0, 2] and matrix.row_entries().tolist() == [2, 0, 2]


def test_job_reads_sources_and_labels(spark, workdir):
    rows = made_up_rows()
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(f"{workdir}/documents.parquet")
    labels = [(i, i % 2, i % 3 == 0) for i in range(0, 150, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic boolean").selectExpr(
        "doc_id", "quality", "int(toxic) as toxic").write.parquet(f"{workdir}/labels.parquet")
    found = A.document_filter_audit(spark, workdir).where("filter_order = 'BADEC'").collect()
    failed = dict(zip((r[0] for r in rows), slow_failures(rows)))
    toxic = {i for i, _, bad in labels if bad}
    for part in ("s0", "s1", ""):
        ids = [r[0] for r in rows if (r[1] or "") == part]
        steps = {r.step: r for r in found if r.part == part}
        assert steps[1].removed == sum("B" in failed[i] for i in ids)
        assert steps[5].kept == sum(not failed[i] for i in ids) and steps[5].good_lost == 0
        assert sum(r.toxic_lost for r in steps.values()) == sum(bool(failed[i]) for i in ids if i in toxic)


def test_odd_tables(odd_docs, no_docs):
    assert A.filter_failures(odd_docs).count() == odd_docs.count()
    assert A.filter_failures(no_docs).count() == 0
