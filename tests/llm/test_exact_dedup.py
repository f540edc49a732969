import hashlib
from collections import defaultdict

from cartlens.llm.exact_dedup import create_digest_index, drop_copies, mark_copies
from cartlens.session import new_work_dir
from tests.helpers import plan_text


def groups(rows):
    out = defaultdict(list)
    for r in rows:
        out[r[1] or ""].append(r[0])
    return out


def new_index(spark, name):
    path = new_work_dir(spark, name)
    create_digest_index(spark, name, path, 4)
    return path


def test_largest_id_stays(spark, docs, rows):
    path = new_index(spark, "digests_one_batch")
    same = groups(rows)
    text = {r[0]: r[1] or "" for r in rows}
    found = mark_copies(docs, "digests_one_batch", path, 4).collect()
    assert len(found) == len(rows)
    for r in found:
        assert bytes(r.digest) == hashlib.sha256(text[r.doc_id].encode()).digest()
        assert (r.keep_id, r.group_size) == (max(same[text[r.doc_id]]), len(same[text[r.doc_id]]))


def test_a_later_batch_is_held_against_the_index(spark, docs):
    path = new_index(spark, "digests_two_batches")
    first = docs.where("doc_id < 60")
    mark_copies(first, "digests_two_batches", path, 4).count()
    size = spark.table("digests_two_batches").count()
    again = mark_copies(first.selectExpr("doc_id + 1000 as doc_id", "text"), "digests_two_batches", path, 4)
    assert all(r.keep_id < 1000 for r in again.collect())
    assert spark.table("digests_two_batches").count() == size


def test_the_index_is_read_without_a_shuffle(spark):
    new_index(spark, "digests_plan")
    known = spark.table("digests_plan").select("digest")
    plan = plan_text(spark.range(9).selectExpr("unhex(sha2(string(id), 256)) as digest").repartition(4, "digest")
                     .join(known.hint("merge"), "digest", "left_anti"))
    assert plan.count("Exchange") == 2 and "SortMergeJoin" in plan  # named in the tree and in the details


def test_kept_documents(docs, rows, odd_docs, no_docs):
    assert sorted(r.doc_id for r in drop_copies(docs).collect()) == sorted(max(g) for g in groups(rows).values())
    kept = drop_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    texts = [r.text or "" for r in kept.collect()]
    assert sorted(texts) == sorted(groups(odd_docs.collect()))
    assert drop_copies(no_docs).count() == 0


def test_later_documents_are_dropped_when_the_index_has_their_text(spark):
    path = new_index(spark, "digests_dropping")
    keep = lambda rows: sorted(tuple(r) for r in drop_copies(
        spark.createDataFrame(rows, "doc_id long, text string"), "digests_dropping", path, 4).collect())
    assert keep([(1, "a"), (2, "a"), (3, "b")]) == [(2, "a"), (3, "b")]
    assert keep([(9, "a"), (3, "b"), (3, "b"), (10, "c")]) == [(3, "b"), (10, "c")]
